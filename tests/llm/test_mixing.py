"""Test source mixing against hand-computed examples and invariants."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm.frames import word_count
from panelcast.llm.mixing import allocate_capped_targets, mix_sources, explode_copies
from panelcast.session import temporary_settings
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import table

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint"


@pytest.mark.parametrize(
    ("budget_share", "targets"),
    [
        (0.011, [6, 4, 1, 0, 0]),
        # The second source reaches its cap only after the first source's excess is redistributed.
        (0.5, [20, 380, 100, 0, 0]),
        (5, [20, 380, 1_400, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, budget_share, targets):
    rows = [
        ("a", 10, 6.0),
        ("b", 190, 4.0),
        ("c", 700, 1.0),
        ("d", 0, 9.0),
        ("e", 100, 0.0),
    ]
    allocated_df = allocate_capped_targets(
        table(spark, rows, "source string, source_size bigint, weight double"),
        budget_share,
        2,
    )
    assert [
        target for _, target in collect_sorted_tuples(allocated_df, "source", "target")
    ] == pytest.approx(targets)


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    sources = ["hot"] * 20_000 + ["Z", "a", "é", None] * 3_000 + ["tiny"]
    docs_df = table(
        spark,
        [
            (doc_id, source, rng.randint(0, 400))
            for doc_id, source in enumerate(sources)
        ],
        SIZED_DOCUMENTS_SCHEMA,
    )
    mixed_df = mix_sources(docs_df, F.col("size"), (5, 2, 1), budget_share=1.1)

    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        epochs = rows[0].target / rows[0].source_size
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 200
        assert all(abs(row.copies - epochs) < 1 and row.copies <= 2 for row in rows)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.1 * docs_df.agg(F.sum("size")).first()[0]
    )
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(
        mix_sources(docs_df.repartition(5), F.col("size"), (5, 2, 1), budget_share=1.1)
    )


def test_rows_with_null_ids_are_sampled_individually(spark):
    docs_df = table(
        spark, [(None, "a", size) for size in range(1, 401)], SIZED_DOCUMENTS_SCHEMA
    )
    mixed_df = mix_sources(docs_df, F.col("size"), [1], budget_share=1.5)
    sampled_size, target = mixed_df.agg(F.sum("taken"), F.max("target")).first()
    assert abs(sampled_size - target) <= 200


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = [
        *sorted(
            f"{letter}{number}" for letter in "Zaé\uffff😀" for number in range(400)
        ),
        None,
    ]
    docs_df = table(
        spark,
        [(doc_id, source, 1_000) for doc_id, source in enumerate(sources)],
        SIZED_DOCUMENTS_SCHEMA,
    ).repartition(3)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = mix_sources(docs_df, F.col("size"), (5, 2, 1), budget_share=0.8)
    assert [
        target for _, target in collect_sorted_tuples(mixed_df, "doc_id", "target")
    ] == pytest.approx([1_500, 600, 300] * 667)


def test_handles_named_weights_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (3, None, "w " * 100_000),
        (4, "b", "x"),
        (5, "c", ""),
    ]
    colliding_columns = {"plan": F.lit(7), "size": F.lit("")}
    docs_df = table(
        spark, rows, "doc_id bigint, source string, text string"
    ).withColumns(colliding_columns)
    mixed_df = mix_sources(
        docs_df, word_count("text"), {"a": 1, None: 1, "c": 1}, budget_share=3
    )
    assert collect_sorted_tuples(
        mixed_df, "doc_id", "size", "target", "copies", "plan"
    ) == [
        (None, 0, 8, 2, 7),
        (1, 2, 8, 2, 7),
        (1, 2, 8, 2, 7),
        (3, 100_000, 200_000, 2, 7),
        (4, 1, 0, 0, 7),
        (5, 0, 0, 0, 7),
    ]
    assert collect_sorted_tuples(
        explode_copies(mixed_df).filter("doc_id > 1"), "doc_id", "epoch"
    ) == [(3, 1), (3, 2)]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    mixed_df = mix_sources(table(spark, [], SIZED_DOCUMENTS_SCHEMA), F.col("size"), [1])
    assert (
        mixed_df.collect() == []
        and "Python" not in mixed_df._jdf.queryExecution().toString()
    )
