from itertools import product

import pyarrow as pa
import pytest

from claimwright.llm.cells import map_tiles
from claimwright.sources.tables import create_small_dataframe


@pytest.mark.parametrize(
    "keys", [([1, 2], [1, 2, 2]), ([1] * 90 + [2, 3] + [5] * 40, [1] * 60 + [2, 4, 5])]
)
def test_rows_with_same_join_key_are_paired_once_in_bounded_tiles(spark, keys):
    schema = pa.schema(dict.fromkeys(["left", "right", "tile_rows"], pa.int64()))

    def cross_join_tile(left, right):
        pairs = list(
            product(
                left["id"].to_pylist(),
                right["id"].to_pylist(),
                [max(len(left), len(right))],
            )
        )
        return pa.table(list(map(list, zip(*pairs))), schema)

    sides = (
        create_small_dataframe(spark, enumerate(side), "id long, key int").selectExpr(
            "*", "0.1D AS load"
        )
        for side in keys
    )
    actual = map_tiles(*sides, "key", cross_join_tile, schema).collect()
    expected = [
        (a, b)
        for (a, a_key), (b, b_key) in product(*map(enumerate, keys))
        if a_key == b_key
    ]
    assert (
        sorted(row[:2] for row in actual) == expected
        and max(row.tile_rows for row in actual) <= 20
    )
