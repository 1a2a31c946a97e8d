"""Detect licences by the digest of their canonical form, using built-in Spark functions.

Normalisation follows the SPDX matching guidelines. It ignores case, whitespace, punctuation,
comment markers, list numbers, copyright lines, spelling variants and the holder's name in the third
BSD clause. Any other edit changes the digest, so a licence with an added or missing clause does
not match the original.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    url_decode,
    when,
    xxhash64,
)

from roomclime.llm.license_texts import LONG_TEXT_DIGESTS, known_wordings
from roomclime.operators.skew import broadcast_if_small
from roomclime.sources.filesystem import escape_glob_path

# Maps each spelling variant, with spaces removed, to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a copyright statement or list number at the start of a line, after any comment markers.
# A sentence that happens to wrap before the word "copyright" must not match.
_COPYRIGHT_PATTERN = r"(?:copyright\s*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*\d{4}).*(?:\W*all rights reserved)?"
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)] "
_IGNORED_PREFIX_PATTERN = (
    rf"(?m)^[ \t#*/;%-]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
_NAMED_HOLDER_PATTERN = "neitherthenameof.{1,80}?northenamesof"


def canonical_form(text: Column) -> Column:
    """Normalise a text to the letters and digits used for licence matching."""
    normalised = regexp_replace(lower(text), _IGNORED_PREFIX_PATTERN, "")
    # Strip spaces first, since a literal replacement is much cheaper than a regex match.
    normalised = regexp_replace(
        replace(normalised, lit(" ")), r"[^a-z&\p{L}\p{N}]+", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return regexp_replace(
        normalised,
        _NAMED_HOLDER_PATTERN,
        "neitherthenameofthecopyrightholdernorthenamesof",
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text's canonical form."""
    return sha2(canonical_form(text), 256)


def build_catalogue(license_texts: DataFrame) -> DataFrame:
    """Return ``license_id`` and ``digest`` per ``text``, skipping null ids and empty canonical forms."""
    normalised = license_texts.select(
        "license_id", canonical_form(col("text")).alias("form")
    )
    valid = normalised.filter("form <> '' AND license_id IS NOT NULL")
    return valid.select("license_id", sha2("form", 256).alias("digest"))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Build a catalogue from a directory of ``<license_id>.txt`` files (the SPDX list layout)."""
    files = spark.read.text(
        escape_glob_path(directory), wholetext=True, pathGlobFilter="*.txt"
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    license_id = regexp_replace(file_name, r"\.txt$", "").alias("license_id")
    return build_catalogue(files.select(license_id, col("value").alias("text")))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Build the default catalogue from short licence texts, notices and long-licence digests."""

    def pairs_to_df(pairs: list[tuple[str, str]], value_column: str) -> DataFrame:
        parsed = from_json(lit(json.dumps(pairs)), "array<array<string>>")
        exploded = spark.range(1, numPartitions=1).select(explode(parsed).alias("pair"))
        return exploded.selectExpr(
            "pair[0] as license_id", f"pair[1] as {value_column}"
        )

    return build_catalogue(pairs_to_df(known_wordings(), "text")).union(
        pairs_to_df(LONG_TEXT_DIGESTS, "digest")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each full text, and each of its lines, against a licence catalogue.

    Returns ``doc_id``, ``text_license`` (the licence matching the full text, or null), ``licenses``
    (all full-text and single-line matches, sorted) and ``n_rows``. If a digest is listed under
    several ids, all of them appear in ``licenses`` and the first is used as ``text_license``.

    Rows are deduplicated by id and text, with the row count in ``n_rows``; a null id is treated
    like any other. Null and empty texts match nothing, long texts are hashed in full, and other
    columns are ignored. Empty input produces empty output. ``catalogue`` defaults to
    :func:`known_licenses`; use :func:`build_catalogue` or :func:`read_catalogue` for a custom one.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    matched_ids = sort_array(collect_set("license_id")).alias("matched")
    ids_by_digest = catalogue.groupBy("digest").agg(matched_ids)
    text = coalesce("text", lit(""))
    full_text_and_lines = concat(array(text), split(text, "\n"))
    part_digests = (
        docs.select("doc_id", "text", xxhash64(text).alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            posexplode_outer(full_text_and_lines).alias("line", "part"),
        )
        .select(
            "doc_id", "text_hash", "line", canonical_digest(col("part")).alias("digest")
        )
    )
    is_full_text = col("line") == 0
    return (
        part_digests.join(broadcast_if_small(ids_by_digest), "digest", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            array_min(collect_set(when(is_full_text, get("matched", 0)))).alias(
                "text_license"
            ),
            sort_array(array_distinct(flatten(collect_set("matched")))).alias(
                "licenses"
            ),
            count_if(is_full_text).alias("n_rows"),
        )
        .drop("text_hash")
    )
