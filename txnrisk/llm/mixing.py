"""Mix sources to target weights, interleaved so that every contiguous range of the mix preserves those weights.

The mix is a sequence of slots of ``BLOCK_WORDS`` words. Slot ``i`` of ``n`` maps to the point ``i * stride mod n``,
where ``n / stride`` approximates the golden ratio. The slot is assigned to the source whose interval of the
cumulative weights contains that point, and a source's k-th slot takes the k-th block of its shuffled documents.
The points are a permutation of the integers below ``n``, so each source gets exactly its target word count.

A null text has size 0 and is never sampled. A null source is treated like any other source. Rows with null or
duplicate ids, and duplicate rows, count as separate documents. Other columns are ignored or passed through, and
empty input gives an empty mix. Results are deterministic regardless of partitioning. Everything runs in the JVM,
and no single task has to process all sources or all documents of one source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.joins import first_document_per_key
from txnrisk.operators.slicing import (
    GLOBAL_GROUP_KEY,
    Measure,
    Slicing,
    add_global_group_key,
    skew_join,
)
from txnrisk.sources.scratch import stage

BLOCK_WORDS = 1024
MAX_EPOCHS = 3
SEED = 42

_POINTS_PER_CELL = 1 << 14
_WHITESPACE = r"\x20\x09-\x0D"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_WHITESPACE}]+")), F.lit(0)).cast(
        "long"
    )


def _content_key() -> Column:
    """Build a non-null key that is equal for rows with the same id, source and text."""
    return F.concat_ws(":", "doc_id", F.xxhash64(F.isnull("source"), "source", "text"))


def _with_prefix_sums(
    df: DataFrame, group_col: str | None, order_by: list[str], **values: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each value, per group or over the whole table. Large groups are sliced."""
    keyed = df if group_col else add_global_group_key(df, order_by[0])
    measures = {name: Measure("sum", value, "before") for name, value in values.items()}
    summed = Slicing.of(keyed, [group_col or GLOBAL_GROUP_KEY], order_by).measure(
        keyed, **measures
    )
    return summed.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in values}
    ).drop(GLOBAL_GROUP_KEY)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: each source's weight times a common level, capped at its capacity.

    Sources saturate in order of capacity per unit weight. Assuming that the first k are saturated gives a lower
    bound on the level, which is exact for the true k, so the level is the maximum over all k.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    weighted = sources.filter(weight > 0).withColumn("full_at", capacity / weight)
    cumulative = _with_prefix_sums(
        weighted,
        None,
        ["full_at", "source_no"],
        full_words=capacity,
        full_weight=weight,
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size") * volume, F.sum(weight)
    ).first()
    level = F.try_divide(
        F.lit(total_words) - F.col("full_words"),
        F.lit(total_weight) - F.col("full_weight"),
    )
    max_level = cumulative.agg(F.max(level)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * max_level)
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return the first integer coprime to ``num_slots``, counting up from ``round(num_slots / golden ratio)``."""
    return next(
        stride
        for stride in count(round(num_slots * (math.sqrt(5) - 1) / 2))
        if math.gcd(stride, num_slots) == 1
    )


def schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block`` index within it, giving every source ``blocks`` slots."""
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    intervals = _with_prefix_sums(
        sources.filter("blocks > 0"), None, ["source_no"], low=F.col("blocks")
    )
    # Binning the points into cells turns the range join on the cumulative weights into an equi-join.
    cells_sql = f"explode(sequence(low div {_POINTS_PER_CELL}, (low + blocks - 1) div {_POINTS_PER_CELL})) AS cell"
    intervals = intervals.selectExpr("source_no", "low", "blocks", cells_sql)
    point_sql = f"bigint(cast(id AS decimal(19)) * {golden_ratio_stride(num_slots)} % {max(num_slots, 1)})"
    points = sources.sparkSession.range(num_slots).selectExpr(
        "id AS slot", f"{point_sql} AS point"
    )
    assignments = points.withColumn(
        "cell", F.expr(f"point div {_POINTS_PER_CELL}")
    ).join(intervals, "cell")
    assignments = stage(
        assignments.filter("point >= low AND point < low + blocks").select(
            "slot", "source_no"
        )
    )
    return _with_prefix_sums(assignments, "source_no", ["slot"], block=F.lit(1))


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's documents, reshuffled every epoch, into blocks until its ``quota`` is reached."""
    epochs = F.expr("explode(sequence(0, (quota - 1) div source_size))")
    epoch_docs = documents.filter("size > 0 AND quota > 0").withColumn("epoch", epochs)
    epoch_docs = epoch_docs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    return (
        _with_prefix_sums(
            epoch_docs, "source_no", ["epoch", "draw", "row_no"], start=F.col("size")
        )
        .filter("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
            ),
        )
        .withColumn("first_word", F.expr(f"greatest(block * {block_words} - start, 0)"))
        .withColumn(
            "words",
            F.expr(f"least(stop, (block + 1) * {block_words}) - start - first_word"),
        )
        .select(
            "source_no",
            "block",
            "row_no",
            "key",
            "doc_id",
            "source",
            "epoch",
            "start",
            "first_word",
            "words",
        )
    )


@dataclass(frozen=True)
class Mixture:
    """A mixing plan: the ``documents`` with their size and ``row_no``, and the ``pieces`` of them that fill the slots.

    Pieces are ordered by ``slot`` and ``start``. Each covers ``words`` words of its document, starting at the
    zero-based offset ``first_word``, during pass number ``epoch`` over its source.
    """

    documents: DataFrame
    pieces: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        volume: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS,
        seed: int = SEED,
    ) -> Mixture:
        """Plan a mix of ``volume`` times the input's word count, given rows of ``doc_id``, ``source`` and ``text``.

        ``weights`` is either a mapping by source name, with a default of 0, or a sequence assigned round-robin to
        the sources in code point order, nulls last. Each source is used for at most ``max_epochs`` epochs, and any
        shortfall is redistributed to the other sources by weight.
        """
        if (
            min(
                weights.values() if isinstance(weights, Mapping) else weights,
                default=-1,
            )
            < 0
        ):
            raise ValueError("a mix needs weights, and none may be negative")
        # Wrap the source in an array to get a null-safe join key: arrays compare equal even if they contain null.
        keyed_docs = docs.select(
            "doc_id",
            F.array("source").alias("origin"),
            _content_key().alias("key"),
            "text",
        )
        doc_sizes = keyed_docs.withColumns(
            {"size": word_count("text"), "row_no": F.monotonically_increasing_id()}
        )
        doc_sizes = stage(doc_sizes.drop("text"))

        sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        sources = stage(
            sources.selectExpr(
                "*", "origin[0] AS source", "isnull(origin[0]) AS unnamed"
            )
        )
        sources = _with_prefix_sums(
            sources, None, ["unnamed", "source"], source_no=F.lit(1)
        )
        sources = _with_targets(
            sources.withColumn("weight", _source_weight(weights)), volume, max_epochs
        )
        sources = sources.withColumn("quota", F.round("target").cast("long"))
        sources = stage(
            sources.withColumn(
                "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
            )
        )

        documents = stage(
            skew_join(doc_sizes, sources, ["origin"], spread_by=["row_no"])
        )
        pieces = _split_into_blocks(documents, block_words, seed).join(
            schedule_slots(sources), ["source_no", "block"]
        )
        return cls(documents, pieces.drop("source_no", "block"))

    def _usage(self) -> DataFrame:
        sampled_words = self.pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
        return self.documents.join(sampled_words, "row_no", "left").fillna(0, ["taken"])

    def report(self) -> DataFrame:
        """Return each document's size, its source's size and target, and the number of words ``taken`` from it."""
        return self._usage().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def block_texts(self, docs: DataFrame) -> DataFrame:
        """Build the training blocks: each ``slot`` with its ``source`` and its pieces' ``doc_ids`` and ``texts``.

        Words keep their trailing whitespace, so concatenating a document's pieces from one epoch reproduces its text
        from the first word on. Each document is split once for all its pieces, and a slot has no more pieces than
        words.
        """
        spans = F.collect_list(F.struct("slot", "start", "first_word", "words")).alias(
            "cuts"
        )
        doc_spans = self.pieces.groupBy("row_no", "key").agg(spans)
        rows = first_document_per_key(
            docs.select("doc_id", "source", "text"), _content_key()
        ).join(doc_spans, "key")
        words = F.regexp_extract_all(
            "row.text", F.lit(f"[^{_WHITESPACE}]+[{_WHITESPACE}]*"), 0
        )

        def with_text(span: Column) -> Column:
            return span.withField(
                "text",
                F.concat_ws(
                    "", F.slice("all_words", span["first_word"] + 1, span["words"])
                ),
            )

        # Exploding a single-element array stops the optimizer from re-splitting the text for each piece.
        tokenized = rows.select(
            "row.doc_id",
            "row.source",
            "cuts",
            F.explode(F.array(words)).alias("all_words"),
        )
        pieces = tokenized.select(
            "doc_id", "source", F.inline(F.transform("cuts", with_text))
        )
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("start", "doc_id", "text"))
        ).alias("pieces")
        slots = pieces.groupBy("slot", "source").agg(sorted_pieces)
        return slots.selectExpr(
            "slot", "source", "pieces.doc_id AS doc_ids", "pieces.text AS texts"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, repeated once per epoch that uses at least half the text.

        Rows with the same id, source and text are all represented by the one whose other columns sort first.
        """
        repeated_keys = F.expr(
            "explode(array_repeat(key, int(round(taken / size)))) AS key"
        )
        rows = first_document_per_key(docs, _content_key())
        return rows.join(
            self._usage().filter("taken > 0").select(repeated_keys), "key"
        ).select("row.*")
