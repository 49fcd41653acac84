"""Framing: cut ordered dump lines into ``<page>`` records and flatten each to one line.

Semantics, per file and in line order, after exact repeat rows are dropped and one trailing
carriage return is removed from each line:

* outside a record, a line exactly equal to the start marker (``"  <page>"``) opens one;
* inside a record every line is content until a line exactly equal to the end marker
  (``"  </page>"``) closes it, so a start line inside a record is content;
* lines outside records, stray end lines included, are dropped;
* a record's text is its lines, each trimmed of U+0000..U+0020, joined by single spaces;
* ``record_seq`` counts a file's records from 0; a record never closed has ``complete`` false.

A line is inside a record exactly when the last marker before it is a start, or it is itself a
start that opens one. That makes the state a "last marker so far" scan, which is associative,
so a file is split into chunks of ``chunk_lines`` consecutive line numbers:

1. the marker lines alone, a small part of all lines, give a table with one row per chunk: the
   marker state and the opening count that reach it, carried from chunk to chunk;
2. with that table every line knows its group before it moves: the records that begin and end in
   its chunk, or one record that goes on into later chunks, with all of its lines;
3. one shuffle brings each group together, where a window cuts it into records and their text is
   joined. No record is moved again.

No step holds a whole file in one task, so a shard with a large share of all lines still
spreads over the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpress.functions.names import shard_key
from shardpress.functions.text import drop_one_cr, ends_with_cr, trim_controls
from shardpress.session import stored

# Marker lines of the MediaWiki export layout, with their two leading spaces.
START_MARKER = "  <page>"
END_MARKER = "  </page>"

DEFAULT_CHUNK_LINES = 1 << 16
DEFAULT_CARRY_GROUP = 1 << 12

_START, _END = 1, 2


@dataclass(frozen=True)
class Markers:
    start: str = START_MARKER
    end: str = END_MARKER


def clean_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Distinct (file_name, line_no) rows, each line less one trailing CR, with its chunk.

    Rows equal in (file_name, line_no) are copies, so one is kept. The rows are shuffled once by
    (file_name, chunk); the de-duplication and the later windows reuse that partitioning. The
    explicit ``chunk`` null filter keeps both uses of this frame in the framing plan identical,
    so the shuffle is computed once and reused.

    A ``chunk`` column already on ``lines`` is used as it is: any grouping of consecutive lines
    whose numbers increase with file order will do, such as the split a line was read from.
    """
    chunk = F.col("chunk") if "chunk" in lines.columns else F.expr(
        f"line_no div {int(chunk_lines)}")
    return (lines
            .where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull()
                   & F.col("line").isNotNull())
            .select("file_name", "line_no", "line", chunk.alias("chunk"))
            .where(F.col("chunk").isNotNull())
            .repartition("file_name", "chunk")
            .dropDuplicates(["file_name", "chunk", "line_no"])
            .select("file_name", "chunk", "line_no",
                    drop_one_cr(F.col("line")).alias("line"),
                    ends_with_cr(F.col("line")).alias("had_cr")))


def _chunk_summary_from_markers(lines: DataFrame, markers: Markers,
                                chunk_lines: int) -> DataFrame:
    """Per chunk marker summary from marker lines only.

    Only lines equal to a marker (before or after dropping one CR) can change the framing
    state, so the per-chunk summary needs just those: a small fraction of the lines, filtered
    at the scan, shuffled and ordered on their own. Chunks without a marker still get a row,
    from a scan of the two key columns only.
    """
    candidates = [markers.start, markers.start + "\r", markers.end, markers.end + "\r"]
    chunk = F.col("chunk") if "chunk" in lines.columns else F.expr(
        f"line_no div {int(chunk_lines)}")
    line = drop_one_cr(F.col("line"))
    marks = (lines.where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull()
                         & F.col("line").isin(*candidates))
             .select("file_name", "line_no", chunk.alias("chunk"),
                     F.when(line == markers.start, F.lit(_START)).otherwise(F.lit(_END))
                     .alias("marker"))
             .where(F.col("chunk").isNotNull())
             .dropDuplicates(["file_name", "line_no"]))
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    marks = marks.withColumn("prev", F.lag("marker").over(in_chunk))
    with_markers = marks.groupBy("file_name", "chunk").agg(
        F.min_by("marker", "line_no").alias("first_marker"),
        F.max_by("marker", "line_no").alias("last_marker"),
        F.count_if((F.col("marker") == _START) & (F.col("prev") == _END)).cast("long")
        .alias("local_opens"),
        F.min("line_no").alias("first_marker_line"),
        F.min(F.when(F.col("marker") == _END, F.col("line_no"))).alias("first_end_line"),
        F.max(F.when((F.col("marker") == _START) & (F.col("prev") == _END), F.col("line_no")))
        .alias("last_open_line"))
    every_chunk = (lines.where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull())
                   .select("file_name", chunk.alias("chunk")).where(F.col("chunk").isNotNull())
                   .distinct())
    return (every_chunk.join(with_markers, ["file_name", "chunk"], "left")
            .fillna(0, ["local_opens"]))


def _chunk_carry(summary: DataFrame, group: int = DEFAULT_CARRY_GROUP) -> DataFrame:
    """Per chunk: whether a record is open on entry, whether its first marker opens one, and
    how many records were opened in earlier chunks of the file.

    The carry is a prefix scan over a file's chunks, done in two levels so that no window
    holds all chunks of a file: chunks are grouped ``group`` at a time, each group is scanned
    for both possible entry states (a record open or not), and a scan over the groups, with one
    row per group, picks the real entry state and the opening count before each group.
    """
    grouped = summary.withColumn("grp", F.expr(f"chunk div {int(group)}"))
    in_group = Window.partitionBy("file_name", "grp").orderBy("chunk")
    before_in_group = in_group.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.last("last_marker", ignorenulls=True).over(before_in_group)
    level1 = grouped.withColumn("seen", seen)
    starts = F.coalesce(F.col("first_marker") == _START, F.lit(False))
    for state, entry in (("o", True), ("c", False)):
        carry_open = F.coalesce(F.col("seen") == _START, F.lit(entry))
        level1 = (level1.withColumn(f"carry_{state}", carry_open)
                  .withColumn(f"opens_{state}", F.col("local_opens")
                              + (starts & ~F.col(f"carry_{state}")).cast("long")))
        level1 = level1.withColumn(f"before_{state}", F.coalesce(
            F.sum(f"opens_{state}").over(before_in_group), F.lit(0)))
    groups = level1.groupBy("file_name", "grp").agg(
        F.max_by("last_marker", F.when(F.col("last_marker").isNotNull(), F.col("chunk")))
        .alias("grp_last"),
        F.sum("opens_o").alias("grp_opens_o"),
        F.sum("opens_c").alias("grp_opens_c"))
    earlier = Window.partitionBy("file_name").orderBy("grp").rowsBetween(
        Window.unboundedPreceding, -1)
    groups = groups.withColumn("grp_open", F.coalesce(
        F.last("grp_last", ignorenulls=True).over(earlier) == _START, F.lit(False)))
    groups = groups.withColumn("grp_opens", F.when(F.col("grp_open"), F.col("grp_opens_o"))
                               .otherwise(F.col("grp_opens_c")))
    groups = groups.withColumn("grp_base", F.coalesce(F.sum("grp_opens").over(earlier),
                                                      F.lit(0)))
    joined = level1.join(groups.select("file_name", "grp", "grp_open", "grp_base"),
                         ["file_name", "grp"])
    def pick(name: str):
        return F.when(F.col("grp_open"), F.col(f"{name}_o")).otherwise(F.col(f"{name}_c"))

    carry_open = pick("carry")
    return joined.select(
        "file_name", "chunk", carry_open.alias("carry_open"),
        (starts & ~carry_open).alias("first_opens"),
        "last_marker", pick("opens").alias("chunk_opens"),
        (F.col("grp_base") + pick("before")).cast("long").alias("opens_before"),
        "first_marker_line", "first_end_line", "last_open_line")


def tag_lines(lines: DataFrame, markers: Markers = Markers(),
              chunk_lines: int = DEFAULT_CHUNK_LINES,
              carry_group: int = DEFAULT_CARRY_GROUP) -> tuple[DataFrame, DataFrame]:
    """Every distinct line with its framing state, and the per-chunk carry table.

    Line columns: file_name, chunk, line_no, line, had_cr, marker (1 start, 2 end, else null),
    open_before, in_record, is_start (opens a record), is_end (closes one), record_seq (null
    outside records).
    """
    clean = clean_lines(lines, chunk_lines)
    marker = (F.when(F.col("line") == markers.start, F.lit(_START))
              .when(F.col("line") == markers.end, F.lit(_END)))
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    local = (clean.withColumn("marker", marker)
             .withColumn("prev_marker", F.last("marker", ignorenulls=True).over(
                 in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("local_open", F.coalesce(
                 (F.col("marker") == _START) & (F.col("prev_marker") == _END), F.lit(False)))
             .withColumn("local_opens_run", F.sum(F.col("local_open").cast("long")).over(
                 in_chunk.rowsBetween(Window.unboundedPreceding, 0))))
    carry = _chunk_carry(_chunk_summary_from_markers(lines, markers, chunk_lines), carry_group)
    joined = local.join(carry.select("file_name", "chunk", "carry_open", "first_opens",
                                     "opens_before"), ["file_name", "chunk"])
    open_before = F.coalesce(F.col("prev_marker") == _START, F.col("carry_open"))
    is_start = F.coalesce(F.col("marker") == _START, F.lit(False)) & ~F.col("open_before")
    past_first = F.col("prev_marker").isNotNull() | F.col("marker").isNotNull()
    seq = (F.col("opens_before")
           + F.when(past_first & F.col("first_opens"), F.lit(1)).otherwise(F.lit(0))
           + F.col("local_opens_run") - 1)
    tagged = (joined.withColumn("open_before", open_before)
              .withColumn("is_start", is_start)
              .withColumn("in_record", F.col("open_before") | F.col("is_start"))
              .withColumn("is_end", F.coalesce(F.col("marker") == _END, F.lit(False))
                          & F.col("open_before"))
              .withColumn("record_seq", F.when(F.col("in_record"), seq.cast("long")))
              .select("file_name", "chunk", "line_no", "line", "had_cr", "marker",
                      "open_before", "in_record", "is_start", "is_end", "record_seq"))
    return tagged, carry


def _line_groups(lines: DataFrame, markers: Markers, chunk_lines: int, carry_group: int) -> DataFrame:
    """Each line that can belong to a record: file_name, first_seq, line_no, marker, text.

    Lines equal in (file_name, first_seq) are a group: whole records, the first with that number.
    A record that is still open where its chunk ends is a group of its own, from its first line on,
    also those in later chunks. No record is open where a group begins.
    """
    chunk = F.col("chunk") if "chunk" in lines.columns else F.expr(f"line_no div {int(chunk_lines)}")
    goes_on = (F.col("last_marker") == _START) & ~(F.col("carry_open") & F.col("last_open_line").isNull())
    carry = _chunk_carry(_chunk_summary_from_markers(lines, markers, chunk_lines), carry_group)
    places = carry.where(F.col("carry_open") | (F.col("chunk_opens") > 0)).select(
        "file_name", "chunk", "opens_before", "chunk_opens",
        F.when(F.col("carry_open"), F.coalesce("first_end_line", F.lit((1 << 63) - 1))).alias("carried_to"),
        F.when(goes_on, F.coalesce("last_open_line", "first_marker_line")).alias("goes_on_from"))
    line = drop_one_cr(F.col("line"))
    first_seq = (F.when(F.col("line_no") <= F.col("carried_to"), F.col("opens_before") - 1)
                 .when(F.col("line_no") >= F.col("goes_on_from"), F.col("opens_before") + F.col("chunk_opens") - 1)
                 .when(F.col("chunk_opens") > 0, F.col("opens_before")))
    return (lines.where(F.col("line").isNotNull()).withColumn("chunk", chunk)
            .join(F.broadcast(places), ["file_name", "chunk"])
            .select("file_name", first_seq.alias("first_seq"), "line_no",
                    F.when(line == markers.start, F.lit(_START)).when(line == markers.end, F.lit(_END)).alias("marker"),
                    trim_controls(line).alias("text"))
            .where(F.col("first_seq").isNotNull()))


def frame_records(lines: DataFrame, markers: Markers = Markers(),
                  chunk_lines: int = DEFAULT_CHUNK_LINES, carry_from: str = "markers",
                  carry_group: int = DEFAULT_CARRY_GROUP) -> DataFrame:
    """Records of a line table: file_name, shard_key, record_seq, record, complete, n_lines.

    The lines are read twice, the first time for their markers only. ``carry_from="markers"``
    suits columnar tables, where that filter reaches the scan. ``"lines"`` writes the lines to such a
    table first, which suits compressed files that are costly to read twice.
    """
    if carry_from == "lines":
        lines = stored(lines, "lines")
    elif carry_from != "markers":
        raise ValueError("carry_from must be 'markers' or 'lines'")
    group = ["file_name", "first_seq"]
    in_group = Window.partitionBy(*group).orderBy("line_no")
    before = in_group.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce((F.col("marker") == _START) & ~F.col("open_before"), F.lit(False))
    tagged = (_line_groups(lines, markers, chunk_lines, carry_group).repartition(*group)
              .withColumn("open_before", F.coalesce(F.last("marker", ignorenulls=True).over(before) == _START, F.lit(False)))
              .withColumn("is_copy", F.coalesce(F.lag("line_no").over(in_group) == F.col("line_no"), F.lit(False)))
              .withColumn("opens", opens)
              .withColumn("opened", F.sum(F.col("opens").cast("long")).over(
                  in_group.rowsBetween(Window.unboundedPreceding, 0))))
    records = (tagged.where((F.col("open_before") | F.col("opens")) & ~F.col("is_copy"))
               .groupBy(*group, (F.col("first_seq") + F.col("opened") - 1).alias("record_seq"))
               .agg(F.expr("listagg(text, ' ') WITHIN GROUP (ORDER BY line_no)").alias("record"),
                    F.count(F.lit(1)).alias("n_lines"),
                    F.coalesce(F.bool_or(F.col("marker") == _END), F.lit(False)).alias("complete")))
    return records.select("file_name", shard_key(F.col("file_name")).alias("shard_key"),
                          "record_seq", "record", "complete", "n_lines")


def count_records(lines: DataFrame, markers: Markers = Markers(),
                  chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per file: ``n_complete`` and ``n_incomplete`` records, counted from marker lines alone,
    so no page text is read or shuffled. A file whose last marker is a start ends in a record
    that was never closed."""
    carry = _chunk_carry(_chunk_summary_from_markers(lines, markers, chunk_lines))
    last = F.max_by("last_marker", F.when(F.col("last_marker").isNotNull(), F.col("chunk")))
    cut_off = F.when(F.col("last") == _START, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return (carry.groupBy("file_name").agg(F.sum("chunk_opens").alias("opened"), last.alias("last"))
            .select("file_name", (F.col("opened") - cut_off).alias("n_complete"),
                    cut_off.alias("n_incomplete")))


def record_lines(lines: DataFrame, markers: Markers = Markers(),
                 chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Lines inside records, in place: file_name, line_no, record_seq, line, is_start, is_end."""
    tagged, _ = tag_lines(lines, markers, chunk_lines)
    return (tagged.where(F.col("in_record"))
            .select("file_name", "line_no", "record_seq", "line", "is_start", "is_end"))


def incomplete_records(records: DataFrame) -> DataFrame:
    """Records cut off at the end of their file: counted, never published."""
    return (records.where(~F.col("complete"))
            .select("file_name", "record_seq", F.col("n_lines").cast("long"), "record"))


def framing_anomalies(lines: DataFrame, markers: Markers = Markers(),
                      chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per file: nested starts, stray ends, near-miss markers, an unclosed end, CRLF lines."""
    tagged, carry = tag_lines(lines, markers, chunk_lines)
    bare = {markers.start.strip(), markers.end.strip()}
    near = (F.col("marker").isNull() & trim_controls(F.col("line")).isin(*sorted(bare)))
    counts = tagged.groupBy("file_name").agg(
        F.count_if(F.coalesce(F.col("marker") == _START, F.lit(False))
                   & F.col("open_before")).cast("long").alias("nested_starts"),
        F.count_if(F.coalesce(F.col("marker") == _END, F.lit(False))
                   & ~F.col("open_before")).cast("long").alias("stray_ends"),
        F.count_if(near).cast("long").alias("near_markers"),
        F.count_if(F.col("had_cr")).cast("long").alias("crlf_lines"),
    )
    final_marker = carry.groupBy("file_name").agg(
        F.max_by("last_marker", F.when(F.col("last_marker").isNotNull(), F.col("chunk")))
        .alias("final_marker"))
    unclosed = F.when(F.col("final_marker") == _START, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return (counts.join(final_marker, "file_name")
            .select("file_name", "nested_starts", "stray_ends", "near_markers",
                    unclosed.alias("unclosed"), "crlf_lines"))


def flatten_lines(lines):
    """One record's text from an array of its lines: each trimmed of U+0000..U+0020, joined
    by single spaces. Inner spaces and blank lines survive; entities stay escaped."""
    return F.array_join(F.transform(lines, trim_controls), " ")
