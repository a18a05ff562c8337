"""Check that physical plans have the properties needed to scale to very large logs."""

import re

import pytest

from firsttry.queries.index import QUERIES
from firsttry.sources.lines import parse_lines, read_lines


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "model_input_rows",
        "range_jumps_per_problem",
        "student_running_progress",
        "student_summary",
        "skill_learning_curves",
        "step_skill_variants",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir, no_broadcast, explain, name
):
    plan = explain(QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_rollup_shuffles_only_partial_aggregates_to_single_partition(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["curriculum_rollup"](spark, sample_dir))
    (exchange_input,) = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan
    )
    assert re.findall(r"(\w+)#", exchange_input) == ["sum", "sum", "count"]


def test_small_vocabularies_are_joined_without_shuffling_the_log(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["model_input_rows"](spark, sample_dir))
    assert "hashpartitioning" not in plan
    assert "step_duration" not in plan


def test_filters_are_pushed_down_to_scan(spark, sample_dir, explain):
    assert "EqualTo(cfa,1)" in explain(QUERIES["correct_steps"](spark, sample_dir))


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, explain):
    assert "TakeOrderedAndProject" in explain(
        QUERIES["preview_first_rows"](spark, sample_dir)
    )
    assert "5, Partial" in explain(
        QUERIES["hardest_problems_per_unit"](spark, sample_dir)
    )


def test_lines_are_split_in_single_operator(spark, sample_dir, explain):
    parsed_df = parse_lines(read_lines(spark, f"{sample_dir}/train_lines.parquet"))
    operators = explain(parsed_df.filter("reason IS NULL")).split("\n\n")
    # Expect two split() calls: one for lines with quotes and one for lines without.
    assert [text.count("split(") for text in operators if "split(" in text] == [2]
