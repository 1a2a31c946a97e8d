"""Find exact similarity links within neighbourhoods: connected components of candidate duplicates.

Similarities are computed in *tiles*, each comparing one bounded block of texts with another. A tile
emits a link count and one edge per linked text, never the full list of pairs. Most components fit
in a single tile. For large components, three optimisations avoid an all-pairs comparison:

- Near duplicates. Texts close to the component's core shingle set are provably all linked, so
  their links are counted without comparing them.
- Templates. Texts that differ only in shingles unique to them are *equivalent*: they are equally
  similar to any third text, so only one representative is compared.
- Chains. A component whose texts mostly have little overlap is partitioned again by sampled
  shingles. Each pair is counted in the first run that puts both texts in the same *cell*.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from roomclime.llm.arrays import lengths_to_bounds, unique_counts
from roomclime.llm.chosen_paths import ChosenPathSearch
from roomclime.llm.clusters import contract_to_stars
from roomclime.llm.shingles import Shingles
from roomclime.llm.tasks import split_into_batches
from roomclime.llm.texts import Texts
from roomclime.operators.skew import broadcast_if_small
from roomclime.sources.scratch import materialise_as_parquet

_LINK_SCHEMA = "a long, b long, n_links long"
_MEMBER_COLUMNS = ["component", "node", "copies", "text", "n_bytes"]
_PROFILE_SCHEMA = (
    "component long, node long, copies long, text string, n_bytes int, is_inner boolean,"
    " n_shingles long, set_hash long, extras array<long>, samples array<long>"
)
_CELL_KEYS = ["component", "run", "sample"]


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits: texts and bytes per block, and number of edges."""

    texts: int = 1024
    text_bytes: int = 4 * 2**20
    edges: int = 1_000_000


def find_exact_links(
    members: DataFrame, search: ChosenPathSearch, task: TaskLimits
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the similarity graph, with partial link counts.

    Summing ``n_links`` by ``a`` gives each node's total. Each row of ``members`` holds a ``node``,
    its ``text``, its number of ``copies`` and its ``component``.
    """
    members = members.withColumn("n_bytes", octet_length("text"))
    block_counts = members.groupBy("component").agg(
        _required_block_count(lit(True), task).alias("n_blocks")
    )
    large_components = broadcast_if_small(block_counts.filter("n_blocks > 1"))
    small_cells = _explode_to_cells(
        members.join(large_components, "component", "left_anti"), _single_cell_samples()
    )
    single_tile_columns = dict.fromkeys(["block", "low", "high"], lit(0))
    links = compare_tiles(small_cells.withColumns(single_tile_columns), search)
    if large_components.isEmpty():
        return links
    return links.unionByName(
        _link_large_components(
            members.join(large_components, "component"), search, task
        )
    )


def compare_tiles(tiles: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Find links between the texts in the ``low`` and ``high`` blocks of each tile."""
    return tiles.groupBy(*_CELL_KEYS, "low", "high").applyInArrow(
        lambda tile: _compare_blocks(search, tile), _LINK_SCHEMA
    )


def _compare_blocks(search: ChosenPathSearch, tile: pa.Table) -> pa.Table:
    blocks, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingles = Shingles.of(Texts.of(tile["text"]), search.shingle_words)
    is_linked = shingles.similarities(low, high) >= search.threshold
    if np.array_equal(low, high):
        is_linked = np.triu(is_linked, 1)
    for sample in (
        tile["earlier"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_linked &= sample[low, None] != sample[high]
    n_links = np.zeros(len(nodes), np.int64)
    n_links[low] += is_linked @ copies[high]
    n_links[high] += copies[low] @ is_linked
    left, right = np.nonzero(is_linked)
    rows, labels = contract_to_stars(low[left], high[right])
    return pa.table({"a": nodes[rows], "b": nodes[labels], "n_links": n_links[rows]})


def _link_large_components(
    members: DataFrame, search: ChosenPathSearch, task: TaskLimits
) -> DataFrame:
    profiles = materialise_as_parquet(_profile_texts(members, search))
    inner_texts = profiles.filter("is_inner")
    cliques = inner_texts.groupBy("component").agg(
        F.min("node").alias("b"), F.sum("copies").alias("n")
    )
    clique_links = inner_texts.join(
        broadcast_if_small(cliques), "component"
    ).selectExpr("node as a", "b", "n - copies as n_links")
    if profiles.filter("NOT is_inner").isEmpty():
        return clique_links

    equivalent_nodes = broadcast_if_small(_find_equivalent_nodes(profiles, search))
    representatives = (
        profiles.join(
            equivalent_nodes.select("node", "proxy", "all_copies"), "node", "left"
        )
        .filter("proxy IS NULL OR proxy = node")
        .withColumn("copies", coalesce("all_copies", "copies"))
        .select(*_MEMBER_COLUMNS, "is_inner", "samples")
    )
    tile_links = materialise_as_parquet(
        compare_tiles(_replicate_to_tiles(representatives, task), search)
    )
    return clique_links.unionByName(tile_links).unionByName(
        _link_equivalent_nodes(equivalent_nodes, tile_links)
    )


def _profile_texts(members: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Profile each text against its component's core: the shingles in most texts of block 0.

    ``is_inner`` marks texts within half the maximum allowed distance of the core. Jaccard distance
    satisfies the triangle inequality, so any two inner texts are linked, whichever core is chosen.
    ``extras`` holds the text's shingles that are not in the core.
    """
    members = members.withColumn("block", _hash_to_block("n_blocks"))
    cores = (
        members.filter("block = 0")
        .groupBy("component")
        .applyInArrow(
            lambda block: _find_core_shingles(search, block),
            "crowd long, n_blocks long, core binary",
        )
        .withColumn("part", explode(sequence(lit(0).cast("long"), col("n_blocks") - 1)))
    )
    cogrouped = members.groupBy("component", "block").cogroup(
        cores.groupBy("crowd", "part")
    )
    return cogrouped.applyInArrow(partial(_profile_block, search), _PROFILE_SCHEMA)


def _find_core_shingles(search: ChosenPathSearch, block: pa.Table) -> pa.Table:
    hashes, _ = Shingles.of(Texts.of(block["text"]), search.shingle_words).memberships()
    shingles, doc_freqs = unique_counts(hashes)
    core = shingles[2 * doc_freqs > len(block)].tobytes()
    return pa.table(
        {
            "crowd": block["component"][:1],
            "n_blocks": block["n_blocks"][:1],
            "core": [core],
        }
    )


def _profile_block(
    search: ChosenPathSearch, block: pa.Table, cores: pa.Table
) -> pa.Table:
    core = Texts.of(cores["core"]).data.view(np.uint64)
    shingles = Shingles.of(Texts.of(block["text"]), search.shingle_words)
    hashes, text_indices = shingles.memberships()
    in_core = np.isin(hashes, core)
    count_per_text = partial(np.bincount, minlength=len(block))
    n_shingles = count_per_text(text_indices)
    n_shared = count_per_text(text_indices[in_core])
    set_hashes = np.zeros(len(block), np.uint64)
    np.bitwise_xor.at(set_hashes, text_indices, hashes)
    extras = hashes[~in_core][np.argsort(text_indices[~in_core])].view(np.int64)
    samples = shingles.min_hashes(
        np.arange(search.crowd_runs, dtype=np.uint64), np.uint64
    )
    profiles = {
        "is_inner": n_shared / (n_shingles + len(core) - n_shared)
        > (1 + search.threshold) / 2 + 1e-9,
        "n_shingles": n_shingles,
        "set_hash": set_hashes.view(np.int64),
        "extras": pa.ListArray.from_arrays(
            lengths_to_bounds(n_shingles - n_shared), extras
        ),
        "samples": list(samples.view(np.int64)),
    }
    return split_into_batches(
        pa.table({name: block[name] for name in _MEMBER_COLUMNS} | profiles)
    )


def _find_equivalent_nodes(texts: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Map each ``node`` with equivalents to its group's representative (``proxy``) and ``all_copies``."""
    unique_shingle_stats = (
        texts.select("component", "node", explode("extras").alias("shingle"))
        .groupBy("component", "shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"), bit_xor("shingle").alias("own_hash"))
    )
    candidates = texts.filter("NOT is_inner").join(unique_shingle_stats, "node")
    candidates = candidates.withColumn("shared_hash", expr("set_hash ^ own_hash"))
    group_keys = ["component", "shared_hash", "n_shingles", "n_own"]
    groups = candidates.groupBy(*group_keys).agg(
        count("*").alias("n"),
        F.min("node").alias("proxy"),
        F.sum("copies").alias("all_copies"),
    )
    are_linked = expr("(n_shingles - n_own) / (n_shingles + n_own)") >= search.threshold
    return candidates.join(
        broadcast_if_small(groups.filter("n > 1")), group_keys
    ).select(
        *("node", "proxy", "all_copies"),
        when(are_linked, expr("all_copies - copies")).otherwise(0).alias("among_twins"),
    )


def _link_equivalent_nodes(
    equivalent_nodes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return links among equivalent nodes, plus those each inherits from its representative."""
    proxy_link_counts = tile_links.groupBy(col("a").alias("proxy")).agg(
        F.sum("n_links").alias("outside")
    )
    n_links_expr = "among_twins + if(node = proxy, 0, coalesce(outside, 0)) as n_links"
    joined = proxy_link_counts.join(equivalent_nodes, "proxy", "right")
    return joined.selectExpr("node as a", "proxy as b", n_links_expr).filter(
        "n_links > 0"
    )


def _replicate_to_tiles(texts: DataFrame, task: TaskLimits) -> DataFrame:
    """Replicate each text once per block it must be compared with.

    A component is split into cells only if that produces fewer rows.
    """
    unsplit_plan, split_plan = (
        _plan_blocks(_explode_to_cells(texts, samples), task)
        for samples in (_single_cell_samples(), col("samples"))
    )
    savings = unsplit_plan.select("component", "work").union(
        split_plan.select("component", -col("work"))
    )
    split_flags = savings.groupBy("component").agg(
        (F.sum("work") > 0).alias("is_split")
    )
    cells = _explode_to_cells(
        texts.join(broadcast_if_small(split_flags), "component"),
        when(col("is_split"), col("samples")).otherwise(_single_cell_samples()),
    )
    # Outer block ids count up from 0 and inner ones down from -1. Two inner blocks are never paired.
    is_inner = col("is_inner")
    block = col("block")
    block_id = when(is_inner, -1 - _hash_to_block("n_inner")).otherwise(
        _hash_to_block("n_outer")
    )
    partner_ids = sequence(
        when(is_inner, 0).otherwise(-col("n_inner")), col("n_outer") - 1
    )
    return (
        cells.join(
            broadcast_if_small(_plan_blocks(cells, task).drop("work")), _CELL_KEYS
        )
        .withColumn("block", block_id)
        .withColumn("partner", explode(partner_ids))
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
        .select(
            *_CELL_KEYS, "low", "high", "block", "node", "copies", "text", "earlier"
        )
    )


def _single_cell_samples() -> Column:
    return array(lit(0).cast("long"))


def _explode_to_cells(texts: DataFrame, samples: Column) -> DataFrame:
    """Explode each text to one row per ``run``, with its ``sample`` and those of ``earlier`` runs."""
    cells = texts.select("*", posexplode(samples).alias("run", "sample"))
    return cells.withColumn("earlier", F.slice(samples, 1, col("run")))


def _plan_blocks(cells: DataFrame, task: TaskLimits) -> DataFrame:
    """Return block counts and total tile rows (``work``) for each cell that needs comparisons."""
    is_inner = col("is_inner")
    n_inner = _required_block_count(is_inner, task)
    n_outer = _required_block_count(~is_inner, task)
    n_tile_rows = when(
        count("*") > 1, count("*") * n_outer + count_if(~is_inner) * n_inner
    )
    agg_exprs = [
        n_inner.alias("n_inner"),
        n_outer.alias("n_outer"),
        n_tile_rows.alias("work"),
    ]
    return cells.groupBy(*_CELL_KEYS).agg(*agg_exprs).filter("work > 0")


def _required_block_count(condition: Column, task: TaskLimits) -> Column:
    n_bytes = F.sum(when(condition, col("n_bytes")))
    return ceil(greatest(count_if(condition) / task.texts, n_bytes / task.text_bytes))


def _hash_to_block(n_blocks: str) -> Column:
    return pmod(xxhash64("node"), col(n_blocks))
