"""Line-level deduplication across documents, using an index built incrementally in batches.

The index is a log-structured merge tree (O'Neil et al., 1996) of 128-bit line hashes. Each hash has one slot (the
``seat`` column) for each document needed to make a line common. A batch is anti-joined with the stored runs to find
the free slots. Its documents are assigned to those slots, and only these assignments are written to the batch's run.
A line is common once its last slot is filled, and is retained in the document assigned to the first.

A run is a table bucketed and sorted by hash, so both the anti-join and compaction are per-bucket merges and the index
is never shuffled. Even a line shared by a third of all documents produces only a few output rows per task.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from hashlib import blake2b
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill import storage
from ledgermill.llm.ragged import RaggedArray, lower_ascii
from ledgermill.llm.tasks import make_text_udf
from ledgermill.operators.joins import prefilter_by_bitmap, salted_join
from ledgermill.sinks.bucketed import MAX_BUCKETS, BucketedFolder
from ledgermill.workspace import new_run_path, stored

_HASHES_PER_BUCKET = 1 << 22
_LINE_OCCURRENCES_TYPE = pa.list_(
    pa.struct({"hash": pa.binary(), "lines": pa.list_(pa.int32())})
)
_RUN_SCHEMA = "hash binary, doc_id bigint, seat int"


@dataclass(frozen=True)
class CommonLineRule:
    """Thresholds for treating a line as common.

    The line's key must have at least ``least_chars`` code points and occur in at least ``least_documents`` documents.
    The key is the line with leading and trailing ASCII whitespace stripped and A to Z lowercased.
    """

    least_chars: int = 20
    least_documents: int = 3


def _hash_lines(least_chars: int, texts: RaggedArray) -> pa.Array:
    rows = []
    for text in lower_ascii(texts):
        lines_by_hash = defaultdict(list)
        for line_number, key in enumerate(
            map(bytes.strip, text.tobytes().split(b"\n"))
        ):
            if len(key.decode(errors="replace")) >= least_chars:
                lines_by_hash[blake2b(key, digest_size=16).digest()].append(line_number)
        rows.append(list(lines_by_hash.items()))
    return pa.array(rows, _LINE_OCCURRENCES_TYPE)


def _get_line_occurrences(documents: DataFrame, rule: CommonLineRule) -> DataFrame:
    """Return one row per text and distinct line ``hash``, with the matching line numbers in ``lines``."""
    hashes = make_text_udf(
        partial(_hash_lines, rule.least_chars),
        from_arrow_type(_LINE_OCCURRENCES_TYPE).simpleString(),
    )("text")
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    texts = texts.withColumn("hashed", hashes)
    return stored(
        texts.select("doc_id", "text_hash", F.inline("hashed")), "line-hashes"
    )


@dataclass(frozen=True)
class _IndexState:
    """Persisted index metadata, including the number of committed ``batches`` and the run names on each level."""

    rule: dict[str, int]
    buckets: int
    batches: int = 0
    levels: list[list[str]] = field(default_factory=lambda: [[]])

    @property
    def runs(self) -> list[str]:
        return list(chain(*self.levels))


class LineIndex:
    """An index of the lines in all batches added so far, persisted at ``path`` so that a later job can resume it.

    A common line is retained in the largest ``doc_id`` of the earliest batch that contains it. Every ``fan_in`` runs on
    a level are compacted into one on the next. The first batch fixes the ``rule`` and the number of ``buckets``; allow
    one bucket per few million lines that the index will hold. Only one job may use an index at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: CommonLineRule = CommonLineRule(),
        buckets: int = 256,
        fan_in: int = 4,
    ) -> None:
        if fan_in < 2:
            raise ValueError("A compaction merges at least two runs")
        self._spark = spark
        self._path = path.rstrip("/")
        self._rule = rule
        self._fan_in = fan_in
        self._own = storage.RunOutputFiles(spark, self._path)
        self._state = _IndexState(asdict(rule), buckets)
        if state_files := storage.glob_paths(spark, f"{self._path}/state-*.json"):
            self._state = _IndexState(
                **json.loads(storage.read_text(spark, max(state_files)))
            )
        if self._state.rule != asdict(rule):
            raise ValueError(
                f"The index at {path} was built for another rule: {self._state.rule}"
            )
        self._runs = BucketedFolder(spark, self._path, "hash", self._state.buckets)

    @property
    def runs_per_level(self) -> list[int]:
        """The number of runs on each level, starting with the newest and smallest."""
        return list(map(len, self._state.levels))

    def _write(self, entries: DataFrame) -> str:
        run = self._runs.write(entries.select("hash", "doc_id", "seat"), "run")
        self._own.record(run)
        return run

    def _seated(self, occurrences: DataFrame) -> DataFrame:
        """Assign a batch's documents to each hash's free slots by descending ``doc_id``, dropping any left over."""
        num_slots = self._rule.least_documents
        rank = (
            F.dense_rank()
            .over(Window.partitionBy("hash").orderBy(F.desc("doc_id")))
            .alias("turn")
        )
        ranked = (
            occurrences.where("doc_id IS NOT NULL")
            .select("hash", "doc_id", rank)
            .where(F.col("turn") <= num_slots)
        )
        partitioned = ranked.repartition(self._state.buckets, "hash")
        probes = partitioned.selectExpr(
            "*", f"explode(sequence(1, {num_slots + 1} - turn)) AS free"
        )
        for run in self._state.runs:
            occupied = (
                self._runs.read([run], _RUN_SCHEMA)
                .selectExpr("hash AS known", "seat")
                .hint("merge")
            )
            probes = probes.join(
                occupied, F.expr("hash = known AND free <= seat"), "left_anti"
            )
        return probes.groupBy("hash", "doc_id").agg(
            F.expr("min(free + turn - 1) AS seat")
        )

    def _add(self, occurrences: DataFrame) -> None:
        levels = [list(runs) for runs in self._state.levels]
        levels[0].append(self._write(self._seated(occurrences)))
        level = 0
        while len(levels[level]) >= self._fan_in:
            if level + 1 == len(levels):
                levels.append([])
            levels[level + 1].append(
                self._write(self._runs.read(levels[level], _RUN_SCHEMA))
            )
            levels[level], level = [], level + 1
        state = replace(self._state, batches=self._state.batches + 1, levels=levels)
        storage.write_note(
            self._spark,
            f"{self._path}/state-{state.batches:012d}.json",
            json.dumps(asdict(state)),
        )
        self._state = state
        self._own.remove_all_but(set(state.runs))

    def add(self, documents: DataFrame, batch_id: int | None = None) -> None:
        """Atomically add a batch of documents, none of which may have appeared in an earlier batch.

        If ``batch_id`` is given (0-based, as in Structured Streaming), an already committed batch is skipped.
        """
        if batch_id is not None and batch_id > self._state.batches:
            raise ValueError(f"Batch {self._state.batches} comes next, not {batch_id}")
        if batch_id in (None, self._state.batches):
            self._add(_get_line_occurrences(documents, self._rule))

    def common_lines(self) -> DataFrame:
        """Return the ``hash`` of every common line so far and its ``keeper``, the document that retains it."""
        entries = self._runs.read(self._state.runs, _RUN_SCHEMA)
        lines = entries.groupBy("hash").agg(
            F.min_by("doc_id", "seat").alias("keeper"), F.max("seat").alias("taken")
        )
        return stored(
            lines.where(F.col("taken") == self._rule.least_documents).drop("taken"),
            "common-lines",
        )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove the currently common lines from ``documents``. The schema matches :func:`drop_common_lines`."""
        return _remove_lines(
            documents, _get_line_occurrences(documents, self._rule), self.common_lines()
        )


def _remove_lines(
    documents: DataFrame, occurrences: DataFrame, common_lines: DataFrame
) -> DataFrame:
    matches = salted_join(
        prefilter_by_bitmap(occurrences, common_lines, ["hash"]),
        common_lines,
        ["hash"],
        "doc_id",
    )
    duplicates = matches.where("NOT doc_id <=> keeper").selectExpr(
        "doc_id", "text_hash", "explode(lines) AS line"
    )
    lines_to_drop = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias("dropped")
    )
    rows = documents.select(
        F.struct("*").alias("document"), F.xxhash64("text").alias("own_hash")
    )
    join_condition = F.expr(
        "own_hash = text_hash AND bigint(document.doc_id) <=> doc_id"
    )
    joined = rows.join(lines_to_drop.hint("merge"), join_condition, "left")
    split = joined.select(
        "document",
        "dropped",
        F.split(F.coalesce("document.text", F.lit("")), "\n").alias("lines"),
    )
    retained = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
    )
    cleaned = (
        F.col("document")
        .withField(
            "text",
            F.coalesce(
                F.when(F.col("dropped").isNotNull(), F.array_join(retained, "\n")),
                "document.text",
            ),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField(
            "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
        )
    )
    return split.select(cleaned.alias("document")).select("document.*")


def drop_common_lines(
    documents: DataFrame,
    rule: CommonLineRule = CommonLineRule(),
    num_batches: int = 5,
    fan_in: int = 4,
) -> DataFrame:
    """Remove common lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on line feeds. All occurrences of a common line are retained in the largest ``doc_id`` that contains
    it: documents are added to a new :class:`LineIndex` in ``num_batches`` batches of descending ids. The texts are
    shuffled once.

    A null or empty text counts as one empty line and is unchanged, and a text that loses every line becomes empty. Rows
    that share an id count as one document, and all are returned. A row with a null id does not count towards the
    threshold and retains no common lines. Existing ``n_lines`` and ``n_dropped`` columns are overwritten, and an empty
    input returns no rows.
    """
    spark = documents.sparkSession
    occurrences = _get_line_occurrences(documents, rule)
    quantiles = [i / num_batches for i in range(num_batches)]
    count, min_id, cutoffs = occurrences.agg(
        F.count("*"), F.min("doc_id"), F.percentile_approx("doc_id", quantiles)
    ).first()
    buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), count // _HASHES_PER_BUCKET
    )
    index = LineIndex(
        spark,
        new_run_path(spark, "line-index"),
        rule,
        min(buckets, MAX_BUCKETS),
        fan_in,
    )
    boundaries = sorted({min_id, *cutoffs[1:]}, reverse=True) if cutoffs else []
    for upper_bound, lower_bound in pairwise([None, *boundaries]):
        batch = occurrences.where(F.col("doc_id") >= lower_bound)
        index._add(
            batch if upper_bound is None else batch.where(F.col("doc_id") < upper_bound)
        )
    return _remove_lines(documents, occurrences, index.common_lines())
