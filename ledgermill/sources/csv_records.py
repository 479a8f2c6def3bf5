"""Read CSV files in parallel as one row per record, even when quoted fields contain line breaks.

Whether a line ends inside or outside a quoted field depends on the state it started in. Each line is thus a state
transition that preserves the quote state, flips it, or sets it to a fixed value. The transitions are composed first
across the lines of each file split, and then across the splits of each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgermill.operators.joins import broadcast_if_small, with_group_aggregates
from ledgermill.sources.files import list_data_files, scan_files
from ledgermill.workspace import checkpointed

# Quoted content, in which quotes are escaped by doubling; a quoted string; and a full field with its trailing comma.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'"({_QUOTED_CONTENT_PATTERN})"'
_FIELD_PATTERN = rf'((?:{_QUOTED_PATTERN}|(?!"))[^,]*+),'

_SPLIT_KEY = ["file_path", "file_block_start"]
LINE_ORDER_COLUMNS = [*_SPLIT_KEY, "sequence"]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, f"^{_QUOTED_PATTERN}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_fields(record: Column) -> Column:
    """Parse a CSV record into an array of fields, or null if it has an unclosed quote.

    ``from_csv`` accepts such records, and can misread the record that follows one with a NUL character.
    """
    terminated = F.concat(record, F.lit(","))
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(_FIELD_PATTERN), 1), _unquote
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated.rlike(rf"^(?:{_FIELD_PATTERN})*+\z"), unquoted_fields
    )


def ends_in_quotes(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'^(?:{_FIELD_PATTERN})*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def strip_carriage_return(text: Column) -> Column:
    """Strip the trailing carriage return that a CRLF line ending leaves on a line or record."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited lines as ``text``, with ``LINE_ORDER_COLUMNS`` that sort in file order regardless of splits.

    Every file at or under ``path`` is read, whatever its name, except for job markers and checksum files.
    """
    if not (files := list_data_files(spark, path)):
        raise FileNotFoundError(f"There is no file to read at {path}")
    return scan_files(spark, files, "text", lineSep="\n").selectExpr(
        "file_uri AS file_path",
        "file_block_start",
        "monotonically_increasing_id() AS sequence",
        "value AS text",
    )


def _with_prior_quote_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the ``flip`` and ``fixed`` transitions of all preceding rows, for :func:`_quote_state_before`."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flip_counts_df = df.withColumn(
        "flips", F.coalesce(F.sum("flip").over(preceding_window), F.lit(0))
    )
    return flip_counts_df.withColumn(
        "anchor",
        F.last(F.col("fixed") + F.col("flips"), ignorenulls=True).over(
            preceding_window
        ),
    )


def _quote_state_before(initial_state: Column | int) -> Column:
    """Return 1 if a row starts inside quotes and 0 otherwise, given the state in which the first row starts."""
    return ((F.coalesce("anchor", F.lit(initial_state)) + F.col("flips")) % 2).cast(
        "int"
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote transition and ``openings``, its record's start for either initial state of the split."""
    text = F.col("text")
    # A line with other text after the closing quote cannot be a continuation, so a stray quote stops propagating there.
    can_continue = text.rlike(rf'^{_QUOTED_CONTENT_PATTERN}(?:\z|",|"\r?\z)')
    open_from_outside = ends_in_quotes(text)
    open_from_inside = F.when(
        can_continue, ends_in_quotes(F.concat(F.lit('"'), text))
    ).otherwise(open_from_outside)
    transitions = {
        "fits": can_continue,
        "flip": (open_from_outside & ~open_from_inside).cast("int"),
        "fixed": F.when(
            open_from_outside == open_from_inside, open_from_outside.cast("int")
        ),
    }
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("sequence")
    start_positions = (
        F.when(
            (_quote_state_before(state) == 0) | ~F.col("fits"),
            F.struct(*LINE_ORDER_COLUMNS[1:]),
        )
        for state in (0, 1)
    )
    record_starts = F.array(
        *(
            F.last(start, ignorenulls=True).over(split_window)
            for start in start_positions
        )
    )
    return _with_prior_quote_transitions(
        lines_df.withColumns(transitions), split_window
    ).withColumn("openings", record_starts)


def _compute_split_states(transitions_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``first_state``) and preceding record start (``last_opening``)."""
    splits_df = transitions_df.groupBy(*_SPLIT_KEY).agg(
        F.expr("if(count(fixed) = 0, sum(flip), 0) AS flip"),
        F.expr(
            "max_by(fixed + flips, if(fixed IS NULL, NULL, sequence)) + sum(flip) AS fixed"
        ),
        F.array(*(F.max(F.col("openings")[state]) for state in (0, 1))).alias(
            "openings"
        ),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    split_states_df = _with_prior_quote_transitions(splits_df, file_window).withColumn(
        "first_state", _quote_state_before(0)
    )
    last_record_start = F.max(F.expr("openings[first_state]")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return checkpointed(
        split_states_df.select(
            *_SPLIT_KEY, "first_state", last_record_start.alias("last_opening")
        )
    )


def rejoin_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records, returning the ``LINE_ORDER_COLUMNS`` and ``text`` of every record.

    ``lines_df`` is the output of ``read_lines`` plus each file's field count as ``width``. Lines are merged only if
    they form a complete record with that many fields. Otherwise they remain separate rows, so an unclosed quote does
    not cause other lines to be lost.
    """
    transitions_df = checkpointed(_with_quote_transitions(lines_df))
    line_states_df = transitions_df.join(
        broadcast_if_small(_compute_split_states(transitions_df)), _SPLIT_KEY
    ).withColumns(
        {
            "opening": F.expr("coalesce(openings[first_state], last_opening)"),
            "continues": (_quote_state_before(F.col("first_state")) == 1)
            & F.col("fits"),
            "is_open": F.coalesce(
                "fixed", (_quote_state_before(F.col("first_state")) + F.col("flip")) % 2
            )
            == 1,
        }
    )
    quote_balanced_text = F.expr(
        """concat(if(continues, '"', ''), text, if(is_open, '"', ''))"""
    )
    new_field_count = F.size(parse_fields(quote_balanced_text)) - F.col(
        "continues"
    ).cast("int")
    record_aggs = {"fields": (F.sum, new_field_count), "stays_open": (F.min, "is_open")}
    fragments_df = with_group_aggregates(
        line_states_df.where("continues OR is_open"),
        ["file_path", "opening"],
        "sequence",
        **record_aggs,
    )
    fragments_df = checkpointed(
        fragments_df.selectExpr(
            *LINE_ORDER_COLUMNS,
            "text",
            "opening",
            "fields <=> width AND NOT stays_open AS is_whole",
        )
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*LINE_ORDER_COLUMNS[1:], "text")))["text"],
        "\n",
    )
    merged_df = (
        fragments_df.where("is_whole")
        .groupBy("file_path", "opening")
        .agg(text.alias("text"))
    )
    return (
        line_states_df.where("NOT continues AND NOT is_open")
        .select(*LINE_ORDER_COLUMNS, "text")
        .union(fragments_df.where("NOT is_whole").select(*LINE_ORDER_COLUMNS, "text"))
        .union(merged_df.select("file_path", "opening.*", "text"))
    )
