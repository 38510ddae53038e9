"""Physical plans keep their scale properties: pruned scans, hash aggregates, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

from tarmac.operators.cleaning import row_count_audit, take_sample
from tarmac.plans import cleaning, training


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _read_schema_fields(plan: str) -> int:
    match = re.search(r"ReadSchema: struct<(.*)>", plan)
    assert match, plan
    return len(re.findall(r"(\w+):", match.group(1)))


def _exchange_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_clean_table_prunes_and_hashes(spark, tiny):
    plan = _plan(cleaning.clean_records(spark, tiny), "formatted")
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert _read_schema_fields(plan) == 29
    assert "Tail_Number" not in plan and "Div1Airport" not in plan


def test_narrow_queries_shuffle_only_their_columns(spark, tiny):
    plan = _plan(cleaning.clean_records(spark, tiny, columns=["DayOfWeek", "ArrDelay"]))
    keys = _exchange_keys(plan)
    assert len(keys) == 1
    shuffled = sorted(k.split("#")[0].strip() for k in keys[0].split(", "))
    assert shuffled == ["ArrDelay", "DayOfWeek", "flight_id"]
    # The completeness filter runs before the shuffle.
    assert plan.index("Exchange") < plan.index("Filter")


def test_audit_shuffles_key_and_flag_only(spark, tiny):
    plan = _plan(row_count_audit(cleaning.raw_records(spark, tiny)))
    keys = _exchange_keys(plan)
    assert [k.split("#")[0] for k in keys] == ["flight_id"]
    assert "SortAggregate" not in plan


def test_model_input_is_narrow(spark, tiny, tmp_path):
    data = training.model_input(spark, tiny, str(tmp_path))
    assert set(data.columns) == {"flight_id", *training.MODEL_INPUTS, "delayed", "is_train"}


def test_held_out_rows_are_picked_before_the_shuffle(spark, tiny):
    plan = _plan(training.model_rows(spark, tiny).where("NOT is_train"))
    assert len(_exchange_keys(plan)) == 1
    assert "md5" in plan[plan.index("Exchange"):]


def test_lowest_flights_filter_the_scan(spark, tiny):
    lowest = cleaning.lowest_flights(spark, tiny, 20)
    assert "LessThanOrEqual(flight_id," in _plan(lowest, "formatted")
    expected = take_sample(cleaning.clean_records(spark, tiny), 20, key="flight_id")
    assert sorted(map(str, lowest.collect())) == sorted(map(str, expected.collect()))
