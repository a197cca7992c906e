"""Top-k and bottom-k ranking without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.session import get_shuffle_partitions


def get_top_and_bottom_k(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: int, shard_col: str
) -> DataFrame:
    """Return each group's rows with ``top_rank`` or ``bottom_rank`` <= ``k`` by ``value_col``.

    Ties share a rank and leave a gap, and both ranks are relative to the whole group.

    Each group is first sharded by the hash of ``shard_col``, and each shard drops the rows outside
    its own top and bottom ``k``. Those rows lie strictly between the group's top and bottom rows,
    so their count is enough to correct each remaining row's rank from the opposite end.
    """
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    shard_window = f"{group_window}, _shard"
    shard_id = f"pmod(xxhash64({shard_col}), {get_shuffle_partitions(df.sparkSession)})"

    def rank_and_filter(input_df: DataFrame, window: str, extra_expr: str) -> DataFrame:
        return input_df.selectExpr(
            *df.columns,
            f"rank() OVER ({window} ORDER BY {value_col} DESC) AS top_rank",
            f"rank() OVER ({window} ORDER BY {value_col}) AS bottom_rank",
            extra_expr,
        ).filter(f"top_rank <= {k} OR bottom_rank <= {k}")

    # The lowest row of a shard always passes the filter, so store the shard's row count on it.
    shard_size = f"if(row_number() OVER ({shard_window} ORDER BY {value_col}) = 1, count(*) OVER ({shard_window}), 0)"
    candidates = rank_and_filter(
        df.selectExpr("*", f"{shard_id} AS _shard"),
        shard_window,
        f"{shard_size} AS _size",
    )
    return rank_and_filter(
        candidates, group_window, f"sum(_size - 1) OVER ({group_window}) AS _dropped"
    ).selectExpr(
        *df.columns,
        f"top_rank + if(top_rank > {k}, _dropped, 0) AS top_rank",
        f"bottom_rank + if(bottom_rank > {k}, _dropped, 0) AS bottom_rank",
    )
