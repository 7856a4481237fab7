"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.readers import create_local_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_FUNCTION_WORDS = "the of and to in a is that for with".split()


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return [generate_word() for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(6, 18))).capitalize() + "."
        for _ in range(num_sentences)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def min_component_ids(
    ids: list[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``has_edge`` takes two row indices."""
    min_id_by_index, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {
                candidate for candidate in unvisited if has_edge(node, candidate)
            }
            component += neighbours
            unvisited -= neighbours
        min_id_by_index |= dict.fromkeys(
            component,
            min((ids[i] for i in component if ids[i] is not None), default=None),
        )
    return [min_id_by_index[index] for index in range(len(ids))]
