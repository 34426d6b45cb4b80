"""Exact and near-duplicate line removal with a partition-based edit distance join, using only built-in functions.

``k`` edits leave one of a line's ``k + 1`` segments intact, and shift it by a small bounded offset (Li, Deng, Wang
and Feng, "PASS-JOIN", VLDB 2011). Each distinct line is indexed by its segments, and probes that index with its
substrings at those offsets. ``k`` grows with line length, so each length range has its own index. The longer line of
a pair is the one that is segmented, which maximizes segment width and keeps false candidates rare.

1. Exact duplicates are removed by hash, so a line shared by a million documents is joined only once.
2. Index entries and probes are joined on hashes only. If an index zone fits in one task, both are generated in that
   task from the zone's text; otherwise they are shuffled. Full text is fetched only for candidate lines.
3. A semi join looks for an earlier line within the edit distance and stops at the first match, so pairs are never
   materialized.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import DOC_KEY
from tallyhouse.llm.edit_distance import (
    MAX_EDITS,
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
    within_variable_edit_distance,
)
from tallyhouse.operators.frames import first_per_group, union_by_name
from tallyhouse.session import Materializer, materialize

_POSITION_COLUMNS = [*DOC_KEY, "number"]
# Each index covers a range of line lengths: 8 characters wide for short lines, then an eighth of the length.
_LENGTH_STEP = 8
_MAX_STRING_LENGTH = (1 << 31) - 1
# Probes are many times larger than the text, so they are joined in passes. A pass has one entry per
# ``_CHARS_PER_ENTRY`` corpus characters, keeping it smaller than the text. Corpus size is floored at ``_TURN_CHARS``.
_CHARS_PER_ENTRY, _TURN_CHARS = 16, 200_000_000
# Maximum segments indexed per task. A task handles one zone, or ``_TASK_ZONES`` if each is a single segment wide.
_TASK_SEGMENTS, _TASK_ZONES = 2_000_000, 4
# Zones with few lines are packed into one task, up to this many characters.
_CHARS_PER_TASK = 1_000_000
# Below this many segments, partitioning the corpus by zone is not worth the overhead.
_FEW_SEGMENTS = 20_000
# Total size of the substrings sent to zone tasks in one pass, as a fraction of the corpus.
_SUBSTRING_FRACTION = 0.9
# Full line text is also shuffled in passes, this fraction of the corpus at a time.
_TEXT_FRACTION = 0.35
# Zero the low bytes of each key to reduce shuffle size. A collision only adds a candidate.
_KEY_MASK = -1 << 16
# The parity filter prunes most candidates, but computing a line's parity costs as much as this many verifications.
_PARITY_LENGTH_THRESHOLD = 32
# A block gets one lane (salt value) per ``_LANE_CELLS`` edit distance matrix cells. The block is replicated to every
# lane, so the number of lanes is capped.
_LANE_CELLS, _MOST_LANES = 3_000_000_000, 16


@dataclass(frozen=True)
class LineDedupConfig:
    """Line matching settings. A line is a duplicate if an earlier line in the corpus is within the edit limit.

    The limit is ``edit_percent`` of the longer line's length, rounded down, or ``max_edits`` if that is greater.
    Lines are split on line feeds and compared as they appear in the input, ignoring surrounding whitespace.
    Lines shorter than ``min_chars`` only match exactly, since a few edits can change their meaning.
    Blank lines never match. ``block_lines`` limits how many index entries a probe is compared with at a time, and
    does not affect the result.
    """

    max_edits: int = 2
    min_chars: int = 24
    block_lines: int = 2048
    edit_percent: int = 5

    def __post_init__(self):
        if not 0 <= self.max_edits <= MAX_EDITS or self.min_chars < _LENGTH_STEP:
            raise ValueError(
                f"max_edits must be 0 to {MAX_EDITS}, and min_chars at least {_LENGTH_STEP}"
            )
        if not 0 <= self.edit_percent <= 25:
            raise ValueError("edit_percent must be 0 to 25")

    def limit(self, longer_length: Column) -> Column:
        """Return the maximum edit distance allowed between two lines, given the length of the longer one."""
        relative_limit = F.floor(
            longer_length.cast("bigint") * self.edit_percent / 100
        ).cast("int")
        return F.greatest(relative_limit, F.lit(self.max_edits))


def deduplicate_lines_with_stats(
    documents: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from each document's ``text``, keeping all rows and columns.

    Adds ``n_lines`` (non-blank lines), and ``n_exact_lines`` and ``n_near_lines`` (removed lines).
    A null text has no lines and stays null.
    """
    text = F.col("document.text")
    exact_count = F.coalesce("exact", F.lit(0))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), _has_words)
    cleaned_df = corpus.join_document_results(
        documents,
        repeated_lines(documents, matching),
        text=corpus.remove_lines(text, F.col("numbers")),
        n_lines=F.size(lines).cast("bigint"),
        n_exact_lines=exact_count,
        n_near_lines=F.coalesce(F.array_size("numbers"), F.lit(0)) - exact_count,
    )
    return corpus.refresh_n_chars(cleaned_df)


def deduplicate_lines(
    documents: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Like ``deduplicate_lines_with_stats``, but omit the counts and drop rows with no words left."""
    text = corpus.remove_lines(F.col("document.text"), F.col("numbers"))
    cleaned_df = corpus.join_document_results(
        documents, repeated_lines(documents, matching), text=text
    )
    return corpus.refresh_n_chars(cleaned_df.filter(_has_words(F.col("text"))))


def repeated_lines(
    documents: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return, per ``DOC_KEY``, the zero-based ``numbers`` of duplicate lines and the count of ``exact`` duplicates."""
    lines = corpus.select_with_doc_key(documents, "text").select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(_has_words(F.col("line"))).withColumn(
        "line", _trim_line(F.col("line"))
    )
    lines = lines.withColumn("length", F.length("line"))
    hash_columns = F.xxhash64("line").alias("line_hash"), F.xxhash64(
        "length", "line"
    ).alias("check")
    with corpus.workspace(documents.sparkSession, "repeated-lines") as store:
        # The distinct lines are nearly a full copy of the corpus, so release them before verifying candidates.
        with corpus.workspace(documents.sparkSession, "distinct-lines") as temp_store:
            hashed_df = lines.select(
                *_POSITION_COLUMNS, *hash_columns, "length", "line"
            )
            distinct_df = first_per_group(
                hashed_df, ["line_hash", "check"], _POSITION_COLUMNS
            ).drop("line_hash", "check")
            # Every probe carries its line id, and unlike a hash, a sequential id compresses to a byte or two.
            distinct_df = temp_store(
                distinct_df.withColumn("line_id", F.monotonically_increasing_id())
            )
            exact_duplicates_df = store(
                hashed_df.select(_POSITION_COLUMNS)
                .distinct()
                .join(distinct_df, _POSITION_COLUMNS, "anti")
            )
            num_chars = _count_characters(distinct_df)
            size = max(num_chars, _TURN_CHARS)
            entries_df = union_by_name(
                [
                    temp_store(_get_colliding_entries(hits_df))
                    for hits_df in _find_hits_in_passes(distinct_df, matching, size)
                ]
            )
            pass_filters = _build_pass_filters("line_id", num_chars, size)
            candidates_df = union_by_name(
                [
                    store(
                        _get_candidate_lines(
                            distinct_df, entries_df, matching, pass_filter
                        )
                    )
                    for pass_filter in pass_filters
                ]
            )
        near_duplicates_df = _find_near_duplicate_lines(
            candidates_df, matching, size, store
        )
        duplicates_by_doc = union_by_name(
            [exact_duplicates_df.withColumn("exact", F.lit(True)), near_duplicates_df]
        ).groupBy(DOC_KEY)
        line_numbers = F.sort_array(F.collect_list("number")).alias("numbers")
        return materialize(
            duplicates_by_doc.agg(line_numbers, F.count("exact").alias("exact")),
            "lines",
        )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(corpus.WHITESPACE))


def _has_words(text: Column) -> Column:
    """Check that the text is not blank. Only the left side is trimmed, to avoid scanning the whole string."""
    return F.ltrim(text, F.lit(corpus.WHITESPACE)) != ""


def _count_characters(lines: DataFrame) -> int:
    return lines.agg(F.sum("length")).first()[0] or 0


def _build_pass_filters(column: str, num_chars: int, size: int) -> list[Column]:
    """Return hash filters on ``column`` that split a shuffle of ``num_chars`` into passes, given corpus ``size``."""
    num_passes = max(1, ceil(num_chars / (size * _TEXT_FRACTION)))
    return [
        F.pmod(F.xxhash64(column), F.lit(num_passes)) == pass_id
        for pass_id in range(num_passes)
    ]


class _SegmentIndex(NamedTuple):
    """The index probed by lines of ``low`` to ``high`` characters, or its slice from ``first_zone`` to ``last_zone``.

    It contains those lines and lines up to ``edits`` characters longer, split into segments of ``width`` characters.
    A zone is a group of ``run`` consecutive segments. Segments with overlapping shift ranges share probes, which keeps
    the probe count linear in the line length.
    """

    low: int
    high: int
    edits: int
    width: int
    run: int
    first_zone: int
    last_zone: int
    task: int = 0

    def entries(self, zone: int) -> int:
        """Return an upper bound on a line's probes in a zone, plus its segments in this index and the previous one."""
        first = zone // 2 * self.run
        last = min(first + self.run - 1, (self.edits - zone % 2) // 2)
        return (
            (last - first) * (self.width + 2) + first + last + 3 if first <= last else 0
        )


def _indexes(matching: LineDedupConfig) -> Iterator[_SegmentIndex]:
    low = matching.min_chars
    percent = matching.edit_percent
    while low <= _MAX_STRING_LENGTH:
        high = low + max(_LENGTH_STEP, low // _LENGTH_STEP) - 1
        min_edit_limit = max(matching.max_edits, low * percent // 100)
        edits = max(matching.max_edits, high * percent // (100 - percent))
        # Segment width is bounded by the shortest line, or by the shortest line that is allowed one more edit.
        width = low // (min_edit_limit + 1)
        if edits > min_edit_limit:
            width = min(
                width,
                ceil(100 * (min_edit_limit + 1) / percent) // (min_edit_limit + 2),
            )
        run = 1 if edits <= 2 * width else ceil(2 * edits / width)
        yield _SegmentIndex(low, high, edits, width, run, 0, edits // run + 1)
        low = high + 1


def _table(spark: SparkSession, indexes: list[_SegmentIndex]) -> DataFrame:
    rows = ", ".join(str((part, *index)) for part, index in enumerate(indexes))
    return F.broadcast(
        spark.sql(f"VALUES {rows} AS indexes(part, {', '.join(_SegmentIndex._fields)})")
    )


def _assign_indexes(lines: DataFrame, indexes: list[_SegmentIndex]) -> DataFrame:
    """Join each line to every index that covers its length. ``part`` is the position in ``indexes``."""
    lines = lines.filter(
        F.col("length").between(indexes[0].low, indexes[-1].high + indexes[-1].edits)
    )
    return lines.join(
        _table(lines.sparkSession, indexes),
        F.expr("length BETWEEN low AND high + edits"),
    )


def _find_hits_in_passes(
    lines: DataFrame, matching: LineDedupConfig, size: int
) -> list[DataFrame]:
    """Return, per pass, the probes that match a segment, with the bucket's size (``crowd``) and min id (``head``)."""
    indexes = {index.low: index for index in _indexes(matching)}
    counts = _assign_indexes(lines, [*indexes.values()]).groupBy("low")
    counts = sorted(
        counts.agg(F.expr("count_if(length <= high)"), F.count("*")).collect()
    )
    probing_counts = {indexes[low]: count for low, count, _ in counts if count}
    indexed_counts = {
        indexes[low]: count
        for low, _, count in counts
        if indexes[low] in probing_counts
    }
    is_small_corpus = (
        sum(count * (index.edits + 1) for index, count in indexed_counts.items())
        < _FEW_SEGMENTS
    )
    zone_join_counts = {
        index: count
        for index, count in indexed_counts.items()
        if not is_small_corpus and count * index.run <= _TASK_SEGMENTS
    }
    key_join_counts = {
        index: count
        for index, count in probing_counts.items()
        if index not in zone_join_counts
    }
    lines = lines.withColumn("codes", _to_byte_codes(F.col("line")))
    hit_dfs = [
        _find_hits_by_zone(lines, pass_indexes, matching)
        for pass_indexes in _plan_zone_passes(zone_join_counts, size)
    ]
    hit_dfs += [
        _find_hits_by_key(lines, pass_indexes, matching)
        for pass_indexes in _plan_key_passes(key_join_counts, size)
    ]
    return hit_dfs or [
        _find_hits_by_key(lines, [indexes[matching.min_chars]], matching)
    ]


def _to_byte_codes(text: Column) -> Column:
    """Encode each code point as its low byte, so slicing does not scan the text. Collisions only add candidates."""
    runs = F.regexp_extract_all(text, F.lit(r"(?s).[\x00-\xff]*+"), 0)
    narrowed = F.array_join(
        F.transform(runs, lambda run: F.overlay(run, F.char(F.ascii(run)), 1)), ""
    )
    latin1_bytes = F.encode(
        F.when(text.rlike(r"^[\x00-\xff]*+\z"), text).otherwise(narrowed), "ISO-8859-1"
    )
    return F.when(
        F.octet_length(text) == F.length(text), text.cast("binary")
    ).otherwise(latin1_bytes)


def _plan_zone_passes(
    held: dict[_SegmentIndex, int], size: int
) -> list[list[_SegmentIndex]]:
    """Split indexes into task-sized parts and group those into passes with about equal amounts of text.

    ``held`` maps each index to the number of lines it contains.
    """
    chars_by_part = {}
    for index, count in held.items():
        zones_per_part = (
            _TASK_ZONES
            if index.run == 1 and count * _TASK_ZONES <= _TASK_SEGMENTS
            else 1
        )
        for zone in range(0, index.edits // (2 * index.run) * 2 + 2, zones_per_part):
            part = index._replace(
                first_zone=zone,
                last_zone=min(zone + zones_per_part - 1, index.last_zone),
            )
            num_segments = (part.last_zone - zone + 1) * index.run
            shift_chars = (
                min(zones_per_part, 2) * (zone + part.last_zone) * index.run // 2
            )
            chars_by_part[part] = count * (num_segments * index.width + shift_chars)
    passes = defaultdict(list)
    assigned_chars = 0
    total_chars = sum(chars_by_part.values())
    task = task_chars = 0
    for part, num_chars in chars_by_part.items():
        current_pass = passes[
            assigned_chars
            * ceil(total_chars / (size * _SUBSTRING_FRACTION))
            // total_chars
        ]
        if not current_pass or task_chars + num_chars > _CHARS_PER_TASK:
            task = task + 1 if current_pass else 0
            task_chars = 0
        current_pass.append(part._replace(task=task))
        assigned_chars = assigned_chars + num_chars
        task_chars = task_chars + num_chars
    return list(passes.values())


def _plan_key_passes(
    probing: dict[_SegmentIndex, int], size: int
) -> list[list[_SegmentIndex]]:
    """Group index zones into passes with about equal numbers of entries.

    ``probing`` maps each index to the number of lines that probe it.
    """
    passes, assigned_entries = defaultdict(dict), 0
    for index, count in probing.items():
        for zone in range(index.last_zone + 1):
            current_pass = passes[assigned_entries * _CHARS_PER_ENTRY // size]
            current_pass[index] = current_pass.get(
                index, index._replace(first_zone=zone)
            )._replace(last_zone=zone)
            assigned_entries += count * index.entries(zone)
    return [list(current_pass.values()) for current_pass in passes.values()]


def _find_hits_by_zone(
    lines: DataFrame, parts: list[_SegmentIndex], matching: LineDedupConfig
) -> DataFrame:
    """Find hits with a partition-local join, so probes are never shuffled.

    Each task receives only the substrings that its zones cover, measured from either end of each line.
    """
    length, width, run, skipped = map(F.col, ["length", "width", "run", "skipped"])
    start = F.shiftright("first_zone", 1) * run * (width - 1)
    last_segment = F.least(
        (F.shiftright("last_zone", 1) + 1) * run - 1, F.shiftright("edits", 1)
    )
    end = F.least(last_segment * (width + 1) + width, length)
    front, back = (
        F.substring("codes", offset + 1, end - skipped)
        for offset in (skipped, length - end)
    )
    single_zone_codes = F.when(F.col("first_zone") % 2 == 0, front).otherwise(back)
    zone_codes = F.when(
        F.col("first_zone") == F.col("last_zone"), single_zone_codes
    ).otherwise(F.concat(front, back))
    substrings_df = (
        _assign_indexes(lines, parts)
        .withColumn("skipped", start)
        .withColumn("codes", zone_codes)
    )
    substrings_df = substrings_df.select("task", "part", "line_id", "length", "codes")
    substrings_df = substrings_df.repartitionById(parts[-1].task + 1, "task")
    substrings_df = substrings_df.join(
        _table(lines.sparkSession, parts).drop("task"), "part"
    ).withColumn("skipped", start)

    index_df = _aggregate_buckets(
        _build_index_entries(substrings_df, matching, probing=False), "task", "key"
    ).alias("index")
    probes_df = _build_index_entries(substrings_df, matching, probing=True).alias(
        "probe"
    )
    # Spark hashes join keys fastest when they fit in 64 bits together, so the rest of the key is a residual predicate.
    join_condition = "probe.task = index.task AND int(probe.key >> 32) = int(index.key >> 32) AND probe.key ^ index.key = 0"
    hits_df = probes_df.join(index_df.hint("shuffle_hash"), F.expr(join_condition))
    # Deduplicate, since a repetitive line matches the same key at many shifts.
    return (
        hits_df.select("probe.task", "probe.key", "line_id", "crowd", "head")
        .distinct()
        .drop("task")
    )


def _find_hits_by_key(
    lines: DataFrame, indexes: list[_SegmentIndex], matching: LineDedupConfig
) -> DataFrame:
    """Find hits by shuffling every probe. Costs several times more, but spreads a zone of any size over all tasks."""
    lines = _assign_indexes(lines, indexes).withColumn("skipped", F.lit(0))
    index_df = _aggregate_buckets(
        _build_index_entries(lines, matching, probing=False), "key"
    )
    return corpus.join_sparse(
        _build_index_entries(lines, matching, probing=True), index_df, ["key"], "inner"
    )


def _build_index_entries(
    lines: DataFrame, matching: LineDedupConfig, probing: bool
) -> DataFrame:
    """Emit a ``key`` for each segment of a line, in its own index and in any that a shorter match would probe.

    With ``probing``, also emit the shifted substrings that probe the line's own index. At least one intact segment has
    no more edits than segments before it, and likewise after it. Segments are positioned from the nearer end of the
    line to minimize the shifts to try. ``codes`` may omit the middle of the line and ``skipped`` characters at
    either end.
    """
    length, width, run, zone = map(F.col, ["length", "width", "run", "zone"])
    is_probe = F.lit(probing) & (length <= F.col("high"))
    percent = matching.edit_percent
    max_match_length = F.floor(length.cast("bigint") * 100 / (100 - percent))
    lines = lines.withColumn(
        "edits", matching.limit(F.when(is_probe, max_match_length).otherwise(length))
    )
    # Referencing ``codes`` here makes Spark evaluate it once per line instead of once per exploded row.
    zones = F.when(F.col("codes").isNotNull(), F.sequence("first_zone", "last_zone"))

    from_end = zone % 2
    first = F.shiftright(zone, 1) * run
    last = F.least(first + run - 1, F.shiftright(F.col("edits") - from_end, 1))

    def to_position(offset: Column) -> Column:
        relative_offset = offset - F.col("skipped")
        return F.when(from_end == 0, relative_offset + 1).otherwise(
            -relative_offset - width
        )

    probe_starts = F.sequence(
        to_position(first * width - first),
        to_position(last * width + last),
        1 - 2 * from_end,
    )
    segment_starts = F.sequence(
        to_position(first * width),
        to_position(last * width),
        (1 - 2 * from_end) * width,
    )
    starts = F.explode(F.when(is_probe, probe_starts).otherwise(segment_starts))
    exploded_df = (
        lines.withColumn("zone", F.explode(zones))
        .filter(first <= last)
        .withColumn("start", starts)
    )
    key = F.xxhash64("low", zone, F.substring("codes", F.col("start"), width))
    return exploded_df.select("task", key.bitwiseAND(_KEY_MASK).alias("key"), "line_id")


def _aggregate_buckets(segments_df: DataFrame, *keys: str) -> DataFrame:
    bucket_size = F.when(F.min("line_id") == F.max("line_id"), 1).otherwise(
        F.count("*")
    )
    return segments_df.groupBy(*keys).agg(
        bucket_size.alias("crowd"), F.min("line_id").alias("head")
    )


def _get_colliding_entries(hits_df: DataFrame) -> DataFrame:
    """Return the entries whose key is shared by different lines."""
    line_ids = F.when(F.col("crowd") == 1, F.array("line_id", "head")).otherwise(
        F.array("line_id")
    )
    return hits_df.filter("crowd > 1 OR head != line_id").select(
        "key", "crowd", "head", F.explode(line_ids).alias("line_id")
    )


def _get_candidate_lines(
    distinct_df: DataFrame,
    entries_df: DataFrame,
    matching: LineDedupConfig,
    pass_filter: Column,
) -> DataFrame:
    """Return the lines in this pass that collide with another line in an index, along with the colliding ``keys``.

    ``family`` is a cluster id: the minimum ``head`` over a line's keys, which most of its near duplicates share.
    """
    distinct_df = distinct_df.filter(pass_filter)
    entries_df = entries_df.filter(pass_filter)
    line_keys_df = entries_df.groupBy("line_id").agg(
        F.collect_set("key").alias("keys"),
        F.min("head").alias("family"),
        F.max("crowd").alias("crowd"),
    )
    candidates_df = distinct_df.join(
        line_keys_df.hint("shuffle_hash"), "line_id"
    ).withColumn("edits", matching.limit(F.col("length")))
    parity = F.when(
        (F.col("crowd") > _PARITY_LENGTH_THRESHOLD) & (F.col("edits") <= MAX_EDITS),
        bigram_parity(F.col("line")),
    )
    return candidates_df.withColumns(
        {"place": F.struct(*_POSITION_COLUMNS), "parity": parity}
    ).drop(*_POSITION_COLUMNS, "crowd")


def _find_near_duplicate_lines(
    lines: DataFrame, matching: LineDedupConfig, size: int, store: Materializer
) -> DataFrame:
    """Return the positions of lines that are within the edit limit of an earlier line.

    Each cluster (``family``) is hash-partitioned into blocks. A line probes its own block first, which resolves most
    lines in a large cluster. Only unmatched lines probe the other blocks where lines of similar length share one of
    their keys. Each line belongs to exactly one block, so a pair is compared once however many segments it shares.

    A block can be expensive yet too small for Spark to split. Its probes are then salted across ``lanes``.
    """
    num_blocks = F.ceil(F.count("*") / matching.block_lines)
    cells_per_block = (
        (F.count("*") / num_blocks - 1) / 2 * F.sum(F.pow("length", 2)) / num_blocks
    )
    num_lanes = F.greatest(
        F.lit(1), F.ceil(F.least(cells_per_block / _LANE_CELLS, F.lit(_MOST_LANES)))
    )
    cluster_sizes_df = lines.groupBy("family").agg(
        num_blocks.alias("blocks"), num_lanes.alias("lanes")
    )
    lines = corpus.join_sparse(
        lines,
        store(cluster_sizes_df.filter("blocks > 1 OR lanes > 1")),
        ["family"],
        "left",
    )
    block_number = F.pmod(F.xxhash64("line_id"), F.coalesce("blocks", F.lit(1)))
    lines = lines.withColumns(
        {
            "block": F.xxhash64("family", block_number),
            "lanes": F.coalesce("lanes", F.lit(1)),
        }
    )
    num_chars = _count_characters(lines)
    pass_dfs = map(lines.where, _build_pass_filters("block", num_chars, size))
    matched_df = union_by_name(
        [store(_with_earlier_match(pass_df, pass_df, matching)) for pass_df in pass_dfs]
    )

    unmatched_df = lines.join(matched_df, "place", "anti").withColumnRenamed(
        "block", "own_block"
    )
    per_key_columns = (
        "length",
        "edits",
        "place.doc_order",
        F.explode("keys").alias("key"),
    )
    length_bounds = F.expr("min(length - edits) AS shortest_partner"), F.max(
        "length"
    ).alias("longest")
    key_blocks = lines.select("block", "lanes", *per_key_columns).groupBy(
        "key", "block", "lanes"
    )
    key_blocks = key_blocks.agg(F.min("doc_order").alias("since"), *length_bounds)
    probe_targets_df = unmatched_df.select(
        "line_id", "own_block", *per_key_columns
    ).join(key_blocks, "key")
    probe_targets_df = probe_targets_df.filter(
        "block != own_block AND since <= doc_order"
    )
    probe_targets_df = probe_targets_df.filter(
        "length BETWEEN shortest_partner AND longest + edits"
    )
    probe_targets_df = store(
        probe_targets_df.select("line_id", "length", "block", "lanes").distinct()
    )
    probe_lines_df = lines.drop("block", "lanes", "length")
    matched_dfs = [matched_df]
    for pass_filter in _build_pass_filters(
        "line_id", num_chars + _count_characters(probe_targets_df), size
    ):
        probes_df = probe_lines_df.filter(pass_filter).join(
            probe_targets_df.filter(pass_filter), "line_id"
        )
        matched_dfs.append(store(_with_earlier_match(probes_df, lines, matching)))
    return union_by_name(matched_dfs).select("place.*")


def _with_earlier_match(
    probes_df: DataFrame, entries_df: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    probes_df = probes_df.withColumn(
        "lane", F.pmod(F.xxhash64("block", "line_id"), F.col("lanes"))
    )
    entries_df = entries_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    same_block_and_lane = F.expr(
        "probe.block = entry.block AND probe.lane = entry.lane"
    )
    pair = (F.col("probe.line"), F.col("entry.line"))
    edits = F.greatest("probe.edits", "entry.edits")
    passes_prefilter = (
        (F.abs(F.col("probe.length") - F.col("entry.length")) <= edits)
        & passes_parity_filter(F.col("probe.parity"), F.col("entry.parity"), edits)
        & (F.col("entry.place") < F.col("probe.place"))
        & F.arrays_overlap("probe.keys", "entry.keys")
    )
    fixed_limit_match = F.when(
        edits == matching.max_edits, within_edit_distance(*pair, matching.max_edits)
    )
    join_condition = same_block_and_lane & F.when(
        passes_prefilter,
        fixed_limit_match.otherwise(within_variable_edit_distance(*pair, edits)),
    )
    return (
        probes_df.alias("probe")
        .join(entries_df.alias("entry"), join_condition, "semi")
        .select("place")
        .distinct()
    )
