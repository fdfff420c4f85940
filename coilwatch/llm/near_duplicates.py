"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

Each distinct shingle set is indexed under every (coordinate, value) entry of its signature. Similar documents share at
least a threshold number of posting lists, so with entries sorted rarest first they must collide within a prefix. Most
documents have only unique entries in that prefix and are filtered out before any pairs are compared.

Candidate pairs are never materialized, since one posting list may hold a third of the corpus. Documents are partitioned
into bounded blocks, and tasks count collisions and verify matches on the full sets within tiles of one or two blocks:

1. Compare each block with the most central document of each of its lists. This connects dense clusters in linear time.
2. If a list still spans several components, compare the blocks containing its outliers (`strays`) with all its other
   blocks, so no edge is missed. This costs O(outliers * members), so an exact bound prunes first: two documents that
   both have many unique shingles cannot be similar, and their blocks need no comparison. This keeps the cost linear
   for pages generated from one template.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from coilwatch.llm.batches import map_chunks
from coilwatch.llm.components import connected_components
from coilwatch.llm.corpus import (
    join_skewed,
    deduplicate_by_id,
    restore_input_columns,
    nest_input_columns,
)
from coilwatch.llm.minhash import SKETCH_SCHEMA, MinHashSettings, link_tile, sketch
from coilwatch.operators.frames import aggregate, with_columns
from coilwatch.operators.joins import semi_join_keys, anti_join_keys
from coilwatch.storage.scratch import Workspace, materialize

BLOCK_SHINGLES = 400_000
# Fixed per-document overhead used when sizing blocks, measured in shingles.
OVERHEAD_SHINGLES = 100
# A posting list this many times longer than a document's prefix lists is boilerplate and makes a poor blocking key.
BOILERPLATE_RATIO = 32


def near_duplicate_groups(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (smallest doc_id in the connected component) and `kept` for each doc_id.

    Text is ASCII-lowercased before shingling, and a text shorter than a shingle becomes a single shingle. Identical
    sets always match. Text that is null or has no words yields an empty set and matches nothing.

    Rows are deduplicated by doc_id, keeping the greatest text. Rows with a null doc_id match nothing and are all kept,
    with a null component_id. Text is not truncated, other columns are not read, and empty input produces an empty
    result.
    """
    return _compute_groups(
        deduplicate_by_id(documents.select("doc_id", "text")), settings, block_shingles
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per group, as chosen by `near_duplicate_groups`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        _compute_groups(documents, settings, BLOCK_SHINGLES)
        .where("NOT kept")
        .select("doc_id")
    )
    return restore_input_columns(
        anti_join_keys(nest_input_columns(documents, doc_id="doc_id"), duplicate_ids)
    )


def _compute_groups(
    documents: DataFrame, settings: MinHashSettings, block_shingles: int
) -> DataFrame:
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    with Workspace(documents.sparkSession) as workspace:
        sketches = map_chunks(texts, partial(sketch, settings), SKETCH_SCHEMA).drop(
            "shingles"
        )
        sketches = with_columns(
            sketches, digest="IF(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)"
        )
        sketches = workspace.table(sketches, "sketches")
        unique_sketches = aggregate(
            sketches.where("digest IS NOT NULL"),
            ["digest"],
            doc_id="min(doc_id)",
            signature="any_value(signature)",
        )
        unique_sketches = workspace.table(unique_sketches, "originals")

        prefixes = workspace.table(
            _signature_prefixes(unique_sketches, settings.min_collisions, workspace),
            "prefixes",
        )
        shingle_sets = map_chunks(
            semi_join_keys(texts, prefixes.select("doc_id")),
            partial(sketch, settings),
            SKETCH_SCHEMA,
        )
        candidates = workspace.table(
            shingle_sets.drop("digest").join(prefixes, "doc_id"), "members"
        )
        edges = _SimilaritySearch(
            candidates, settings, block_shingles, workspace
        ).links()

        components = _with_component(unique_sketches, edges).select(
            "digest", "component"
        )
        groups = join_skewed(
            sketches, components, ["digest"], workspace, "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        return materialize(
            with_columns(groups, kept="doc_id <=> component_id"), "near-duplicates"
        )


def _signature_prefixes(
    unique_sketches: DataFrame, threshold: int, workspace: Workspace
) -> DataFrame:
    """Return documents that can reach the collision threshold, with the `prefix` in which any match must collide.

    `centrality` is the total length of a document's posting lists. `home` is the blocking key: the entry of its longest
    non-boilerplate list. Most of a document's matches share that entry, so blocking on it co-locates them.
    """
    postings = unique_sketches.selectExpr("doc_id", "explode(signature) AS entry")
    shared_entries = aggregate(postings, ["entry"], length="count(1)").where(
        "length > 1"
    )
    doc_lists = aggregate(
        join_skewed(postings, shared_entries, ["entry"], workspace),
        ["doc_id"],
        lists="sort_array(collect_list(struct(length, entry)))",
        centrality="sum(length)",
    )
    doc_lists = with_columns(
        doc_lists.where(f"size(lists) >= {threshold}"),
        last=f"size(lists) - {threshold}",
    )
    non_boilerplate = f"filter(lists, list -> list.length <= {BOILERPLATE_RATIO} * lists[last].length)"
    return doc_lists.selectExpr(
        "doc_id",
        "centrality",
        "slice(lists.entry, 1, last + 1) AS prefix",
        f"element_at({non_boilerplate}, -1).entry AS home",
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    return with_columns(
        df.join(edges, "doc_id", "left"), component="coalesce(other, doc_id)"
    ).drop("other")


class _SimilaritySearch:
    """Two-pass similarity search over prefix-filtered documents, given their signatures and full shingle sets."""

    def __init__(
        self,
        candidates: DataFrame,
        settings: MinHashSettings,
        block_shingles: int,
        workspace: Workspace,
    ):
        self.members = candidates
        self.rule = settings
        self.block_shingles = block_shingles
        self.work = workspace

    def links(self) -> DataFrame:
        """Map each matched document to the smallest doc_id (`other`) in its connected component."""
        blocks = self._deal(
            self.members.select("doc_id", "n_shingles", "home", "centrality", "prefix"),
            ["home"],
        )
        postings = blocks.selectExpr("*", "explode(prefix) AS entry")
        centres = aggregate(
            postings, ["entry"], centre="max(struct(centrality, doc_id)).doc_id"
        )
        centres = self.work.table(centres, "centres")
        block_centres = (
            postings.select("entry", "block")
            .distinct()
            .join(centres, "entry")
            .select("block", "centre")
        )
        tile_assignments = (
            blocks.selectExpr("block AS tile", "doc_id").union(block_centres).distinct()
        )
        edges = connected_components(
            self._link(with_columns(tile_assignments, component="doc_id")), self.work
        )

        unresolved = self.work.table(
            self._unsettled(_with_component(blocks, edges), centres), "unsettled"
        )
        if unresolved.isEmpty():
            return edges
        return connected_components(
            edges.union(self._link(self._seats_for_strays(unresolved))), self.work
        )

    def _unsettled(self, blocks: DataFrame, centres: DataFrame) -> DataFrame:
        """Return documents whose posting lists may still yield an edge, with those `lists` and per-list outlier flags.

        The first pass already compared each list's centre with its members, and all documents within a block. An
        outlier is a document outside the component of the list's most central remaining member.
        """
        postings = blocks.selectExpr("*", "explode(prefix) AS entry").drop("prefix")
        postings = self.work.table(
            postings.join(centres, "entry").where("doc_id != centre"), "postings"
        )
        list_status = aggregate(
            postings,
            ["entry"],
            is_open="min(component) < max(component) AND min(block) < max(block)",
            main="max(struct(centrality, component)).component",
        )
        return aggregate(
            join_skewed(postings, list_status.where("is_open"), ["entry"], self.work),
            ["doc_id", "n_shingles", "home", "component"],
            lists="collect_list(struct(entry, component != main AS strays))",
            is_stray="bool_or(component != main)",
        )

    def _seats_for_strays(self, unresolved: DataFrame) -> DataFrame:
        blocks = self._deal(
            self._with_distinctness(unresolved), ["home", "is_stray", "is_distinct"]
        )
        postings = blocks.selectExpr("block", "is_distinct", "inline(lists)")
        entries = aggregate(
            postings, ["entry", "block", "is_distinct"], strays="bool_or(strays)"
        )
        entries = self.work.table(entries, "lists")

        def pair_blocks(left_filter: str, right_filter: str) -> DataFrame:
            return (
                entries.where(left_filter)
                .selectExpr("entry", "block AS guest")
                .join(entries.where(right_filter), "entry")
            )

        pairs = pair_blocks("strays AND NOT is_distinct", "is_distinct").union(
            pair_blocks("strays", "NOT is_distinct")
        )
        tiles = pairs.selectExpr(
            "least(guest, block) AS low", "greatest(guest, block) AS high"
        ).distinct()
        tile_blocks = tiles.selectExpr(
            "xxhash64(low, high) AS tile",
            "explode(array_distinct(array(low, high))) AS block",
        )
        return tile_blocks.join(blocks, "block").select("tile", "doc_id", "component")

    def _with_distinctness(self, documents: DataFrame) -> DataFrame:
        """Add an `is_distinct` flag such that no two flagged documents can be similar.

        A pair's intersection is bounded by either document's non-unique shingles, while its union also includes the
        unique shingles (`alone`) of both. To match, one must use at most half the difference the threshold allows.
        """
        percent = self.rule.percent
        shingle_sets = semi_join_keys(self.members, documents.select("doc_id"))
        shingles = shingle_sets.selectExpr("doc_id", "explode(shingles) AS shingle")
        doc_frequencies = aggregate(
            shingles, ["shingle"], doc_id="min(doc_id)", holders="count(1)"
        )
        counts = aggregate(
            doc_frequencies.where("holders = 1"), ["doc_id"], alone="count(1)"
        )
        is_distinct = (
            f"({2 * percent} * alone > {100 - percent} * (n_shingles - alone)) IS TRUE"
        )
        return self.work.table(
            with_columns(
                documents.join(counts, "doc_id", "left"), is_distinct=is_distinct
            ),
            "distinct",
        )

    def _deal(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each document a `block` by hashing `keys`, salting groups that exceed the block size."""
        size_expr = f"sum(n_shingles + {OVERHEAD_SHINGLES})"
        salt_counts = aggregate(
            documents, keys, parts=f"ceil({size_expr} / {self.block_shingles})"
        ).where("parts > 1")
        block_expr = f"xxhash64({', '.join(keys)}, pmod(xxhash64(doc_id), parts))"
        blocks = with_columns(
            join_skewed(documents, salt_counts, keys, self.work, "left"),
            block=block_expr,
        )
        return self.work.table(blocks.drop("parts"), "blocks")

    def _link(self, tile_assignments: DataFrame) -> DataFrame:
        settings = self.rule
        tile_docs = tile_assignments.join(
            self.members.drop("n_shingles", "home"), "doc_id"
        )
        return tile_docs.groupBy("tile").applyInArrow(
            lambda tile: link_tile(settings, tile), "doc_id BIGINT, other BIGINT"
        )
