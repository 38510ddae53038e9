"""Cleaning operators: deduplicate, narrow, convert clocks, drop incomplete rows.

The cleaning chain runs in a fixed order: exact duplicates go first, over all
raw columns; then the deny list narrows the table; the four clocks become
minutes after midnight and the two delays are recomputed from them; finally
rows holding a null or NaN anywhere are removed. Rows that differ only in a
dropped column therefore both survive, and nulls in dropped columns or in the
raw delay columns never remove a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.clocks import clock_delay, clock_to_minutes
from tarmac.schema import CLOCK_COLUMNS, DELAY_PAIRS, FLIGHT_KEY, deny_list
from tarmac.sources.csv_files import drop_unnamed


def deduplicate(df: DataFrame, key: str | Sequence[str] | None = None,
                keep: Sequence[str] | None = None) -> DataFrame:
    """Remove rows that repeat another row in every column.

    Nulls compare equal and so does NaN. Without ``key`` every column is
    compared. A ``key`` declares that rows sharing it are identical copies;
    then the distinct may be taken over the key plus only the columns that
    later steps ``keep``, which removes exactly the same rows while hashing and
    shuffling far fewer columns. The plan stays a hash aggregate with a
    map-side partial step, and filters on the kept columns can move below the
    shuffle. Whole rows are dealt out by ``key`` first and compared afterwards,
    as a map-side step would hold nearly all rows of its task in memory.
    """
    if key is None:
        return df.dropDuplicates()
    keys = [key] if isinstance(key, str) else list(key)
    if keep is None:
        return df.repartition(*keys).dropDuplicates()
    columns = list(dict.fromkeys(keys + list(keep)))
    return df.select(*columns).dropDuplicates()


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the table does not have are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def convert_clocks(df: DataFrame, columns: Iterable[str] = CLOCK_COLUMNS) -> DataFrame:
    """Replace each HHMM clock column by minutes after midnight (bigint), in place."""
    present = set(df.columns)
    return df.withColumns({c: clock_to_minutes(c) for c in columns if c in present})


def recompute_delays(df: DataFrame, wrap: bool = False) -> DataFrame:
    """Overwrite DepDelay and ArrDelay with actual minus scheduled minute clocks.

    The raw delay columns are not used. ``wrap`` folds each difference into
    -720..719 so midnight crossings give the true delay.
    """
    return df.withColumns({
        delay: clock_delay(actual, scheduled, wrap=wrap) for delay, actual, scheduled in DELAY_PAIRS
    })


def complete_row(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """True when no column (other than ``exclude``) is null and no floating-point column is NaN."""
    skip = set(exclude)
    checks = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        c = F.col(f"`{field.name}`")
        ok = c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        checks.append(ok)
    out = checks[0]
    for ok in checks[1:]:
        out = out & ok
    return out


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with no null and no NaN in any column; empty strings count as present."""
    return df.na.drop(how="any")


def narrow(df: DataFrame, literal_deny_list: bool = False, unnamed: bool = False) -> DataFrame:
    """Apply the deny list (and optionally drop header-less ``_cN`` columns)."""
    out = drop_columns(df, deny_list(literal=literal_deny_list))
    return drop_unnamed(out) if unnamed else out


def kept_columns(df: DataFrame, literal_deny_list: bool = False, unnamed: bool = False) -> list[str]:
    """The columns :func:`narrow` leaves, in order."""
    return narrow(df, literal_deny_list, unnamed).columns


def clean_flights(raw: DataFrame, key: str | None = FLIGHT_KEY, wrap: bool = False,
                  literal_deny_list: bool = False, unnamed: bool = False,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The clean table: deduplicate, narrow, convert clocks, recompute delays, drop incomplete.

    ``key`` names the table's copy key (None deduplicates on every column),
    ``wrap`` corrects delays for midnight crossings, ``literal_deny_list``
    keeps the deny list's misspelled entry as written and ``unnamed`` also
    drops the ``_cN`` columns a trailing header comma creates in CSV input.

    ``columns`` (with a key) returns only the key and those clean columns.
    Copies are identical, so the row-local completeness test gives the same
    answer for every copy and may run before the distinct; the distinct then
    needs only the key and the requested columns. The same rows come out,
    but the shuffle carries a few columns instead of the whole clean row.
    """
    if key is not None and columns is not None:
        narrowed = narrow(raw, literal_deny_list=literal_deny_list, unnamed=unnamed)
        complete = drop_incomplete(recompute_delays(convert_clocks(narrowed), wrap=wrap))
        return deduplicate(complete, key, keep=list(columns))
    keep = kept_columns(raw, literal_deny_list, unnamed) if key is not None else None
    df = deduplicate(raw, key, keep=keep)
    df = narrow(df, literal_deny_list=literal_deny_list, unnamed=unnamed)
    df = convert_clocks(df)
    df = recompute_delays(df, wrap=wrap)
    return drop_incomplete(df)


def row_count_audit(raw: DataFrame, key: str | None = FLIGHT_KEY, literal_deny_list: bool = False,
                    unnamed: bool = False) -> DataFrame:
    """Raw, distinct and clean row counts in one pass with one narrow shuffle.

    Completeness is a row-local test, so it is evaluated on every raw row
    before the shuffle; with a copy key only ``(key, complete)`` pairs are
    shuffled, and the three counts come from one final aggregate.
    """
    narrowed = recompute_delays(convert_clocks(narrow(raw, literal_deny_list, unnamed)))
    flagged = narrowed.withColumn("_complete", complete_row(narrowed).cast("int"))
    if key is not None:
        per_row = flagged.groupBy(key).agg(
            F.count(F.lit(1)).alias("_copies"), F.first("_complete").alias("_complete"))
    else:
        # Without a key the distinct must compare every raw column.
        distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        narrowed_d = recompute_delays(convert_clocks(narrow(distinct_rows, literal_deny_list, unnamed)))
        per_row = narrowed_d.select(
            "_copies", complete_row(narrowed_d, exclude=["_copies"]).cast("int").alias("_complete"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("_complete"), F.lit(0)).cast("bigint").alias("clean_rows"),
    )


def take_sample(df: DataFrame, n: int = 1000, key: str | None = None) -> DataFrame:
    """Any ``n`` rows; with ``key``, the ``n`` rows with the lowest key (repeatable).

    The keyed form plans as a distributed top-k: each partition keeps its own
    ``n`` smallest keys and only those are merged.
    """
    if key is None:
        return df.limit(n)
    return df.orderBy(F.col(key).asc()).limit(n)
