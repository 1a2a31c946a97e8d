"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical texts, keeping a count of each.
2. Group candidate pairs into connected neighbourhoods with the chosen-path search.
3. Count the links in each neighbourhood by exact similarity, without enumerating the pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from roomclime.llm.chosen_paths import ChosenPathSearch
from roomclime.llm.clusters import components
from roomclime.llm.neighbourhoods import TaskLimits, find_exact_links
from roomclime.llm.tasks import prepare_tasks
from roomclime.operators.skew import SaltedJoin, broadcast_if_small
from roomclime.sources.scratch import materialise_as_parquet


def similarity_classes(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    task: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their shingles is at least the threshold; words
    are split on ASCII whitespace and are not normalised. There are no false positives. ``n_links``
    counts the other rows linked to a row, including exact duplicates. A class is a connected
    component of the links, identified by its smallest ``doc_id``.

    A text shorter than a shingle counts as one shingle. A null text, or one without words, has no
    links and forms a singleton class. Repeated rows count as exact duplicates. ``class_id`` is null
    only if every id in the class is null. Long texts are not truncated, extra columns are ignored,
    and empty input gives empty output.
    """
    linked_texts = _find_linked_texts(docs, search, task)
    doc_digests = docs.select("doc_id", _text_digest())
    return _salted_join_links(doc_digests, linked_texts).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    task: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each of the :func:`similarity_classes`.

    All columns are preserved. Ties on id are broken by a hash of the text; if that also ties, one
    of the tied rows is kept arbitrarily.
    """
    linked_texts = _find_linked_texts(docs, search, task)
    joined_docs = _salted_join_links(
        docs.select(struct("*").alias("doc"), "doc_id", _text_digest()), linked_texts
    )
    representatives = joined_docs.filter(
        col("leads_class") & col("doc_id").eqNullSafe(col("class_id"))
    )
    singletons = joined_docs.filter("n_links IS NULL")
    return singletons.unionByName(representatives.dropDuplicates(["digest"])).select(
        "doc.*"
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _salted_join_links(docs: DataFrame, linked_texts: DataFrame) -> DataFrame:
    """Left-join link results on ``digest``, salting heavily duplicated texts to avoid skew."""
    salted_join = SaltedJoin(linked_texts, "digest", "doc_id", col("copies"))
    return salted_join(docs, broadcast_if_small(linked_texts), ["digest"], "left")


def _find_linked_texts(
    docs: DataFrame, search: ChosenPathSearch, task: TaskLimits
) -> DataFrame:
    """Return the class and link count of each text that has links, keyed by ``digest``."""
    prepare_tasks(docs.sparkSession)
    docs = docs.select("doc_id", "text", _text_digest())
    signatures = materialise_as_parquet(_build_signature_nodes(docs, search))
    text_nodes = signatures.select("node", "digest", "first_id", "copies")
    candidate_edges = search.likely_pairs(
        signatures, lambda nodes: _with_text(docs, text_nodes.join(nodes, "node"))
    )
    neighbourhoods = components(candidate_edges, task.edges)
    links = materialise_as_parquet(
        find_exact_links(
            _with_text(docs, text_nodes.join(neighbourhoods, "node")), search, task
        )
    )
    near_duplicate_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("outside")
    )
    linked_texts = (
        text_nodes.join(near_duplicate_counts, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("outside", lit(0)))
        .filter("n_links > 0")
        .join(components(links, task.edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    representatives = linked_texts.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    class_id = col("leader.first_id")
    is_representative = col("leader.digest") == col("digest")
    return materialise_as_parquet(
        linked_texts.join(representatives, "component").select(
            "digest",
            "copies",
            "n_links",
            class_id.alias("class_id"),
            is_representative.alias("leads_class"),
        )
    )


def _build_signature_nodes(docs: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Assign a ``node`` id and signature to each distinct non-blank text."""
    return (
        docs.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("signature", search.signature(col("text"), 0))
        .groupBy("digest", "signature.sketch", "signature.roots")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _with_text(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch each node's text from one of its source rows."""
    nodes = broadcast_if_small(nodes.withColumnRenamed("digest", "wanted"))
    join_condition = expr("digest = wanted AND doc_id <=> first_id")
    node_texts = docs.join(nodes, join_condition).drop(
        "doc_id", "digest", "wanted", "first_id"
    )
    return materialise_as_parquet(node_texts.dropDuplicates(["node"]))
