"""Find stocks with correlated returns within each industry.

A self-join would shuffle one row per stock pair and day. Instead, each stock's returns are shuffled
as one array, and each task correlates a *tile* of stocks using matrix products and emits only a few
rows per stock. An industry too large for one tile is hash-partitioned into blocks, with one tile
per pair of blocks, so results are exact for industries of any size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import masked_correlations, to_matrix
from tickloom.functions.numeric import ceil_div
from tickloom.market.prices import daily_returns
from tickloom.operators.components import connected_components
from tickloom.operators.lookup import LookupTable
from tickloom.operators.ranking import top_k
from tickloom.session import materialize

BLOCK_SYMBOLS = 1500


class _CorrelationBlock(NamedTuple):
    """A block of a tile's correlation matrix; ``r`` is NaN where there is no valid correlation.

    ``own`` and ``others`` hold the tile indices of the row and column stocks, respectively.
    """

    own: np.ndarray
    others: np.ndarray
    n_days: np.ndarray
    r: np.ndarray


def _iter_correlation_blocks(
    tile: pa.Table, min_days: int
) -> Iterator[_CorrelationBlock]:
    """Yield correlation blocks covering each pair assigned to the tile, once in each direction."""
    returns = to_matrix(tile["series"].combine_chunks())
    block_ids = tile["block"].to_numpy()
    first_block = tile["first_block"][0].as_py()
    second_block = tile["second_block"][0].as_py()
    left = np.flatnonzero(block_ids == first_block)
    right = np.flatnonzero(block_ids == second_block)
    n_days, r = masked_correlations(returns[left], returns[right], min_days)
    if first_block == second_block:
        r = np.minimum(r, r.T)
        np.fill_diagonal(r, np.nan)
    else:
        yield _CorrelationBlock(right, left, n_days.T, r.T)
    yield _CorrelationBlock(left, right, n_days, r)


def _map_tiles(
    returns: DataFrame,
    instruments: DataFrame,
    min_days: int,
    block_symbols: int,
    summarise: Callable[[pa.ChunkedArray, Iterator[_CorrelationBlock]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``summarise`` with the sorted symbols and the correlations of each tile."""
    members = instruments.filter(F.isnotnull("industry")).select("symbol", "industry")
    block_counts = members.groupBy("industry").agg(
        ceil_div(F.count("*"), block_symbols).alias("n_blocks")
    )
    with_block_counts = LookupTable(block_counts, ["industry"]).attach(members)
    entry = F.struct(
        F.unix_date("trade_date").alias("key"), F.col("daily_return").alias("value")
    )
    series = returns.groupBy("symbol").agg(F.collect_list(entry).alias("series"))
    tiles = (
        series.filter(F.size("series") >= min_days)
        .join(with_block_counts, "symbol")
        .withColumn("block", F.pmod(F.xxhash64("symbol"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
        .groupBy("industry", "first_block", "second_block")
    )

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        return summarise(tile["symbol"], _iter_correlation_blocks(tile, min_days))

    return tiles.applyInArrow(summarise_tile, schema)


def correlated_peers(
    returns: DataFrame,
    instruments: DataFrame,
    k: int = 5,
    min_days: int = 60,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each stock's top ``k`` industry peers by return correlation ``r``.

    Each pair is compared over its ``n_days`` overlapping days and needs at least ``min_days``.
    """

    def select_top_peers(
        symbols: pa.ChunkedArray, blocks: Iterator[_CorrelationBlock]
    ) -> pa.Table:
        tables = []
        for block in blocks:
            # NaN sorts last, and the stable sort breaks ties by symbol.
            top_indices = np.argsort(-block.r, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(
                ~np.isnan(np.take_along_axis(block.r, top_indices, axis=1))
            )
            columns = top_indices[rows, ranks]
            peer_data = {
                "symbol": symbols.take(block.own[rows]),
                "peer": symbols.take(block.others[columns]),
                "n_days": block.n_days[rows, columns],
                "r": block.r[rows, columns],
            }
            tables.append(pa.table(peer_data))
        return pa.concat_tables(tables)

    schema = "symbol string, peer string, n_days bigint, r double"
    candidates = _map_tiles(
        returns, instruments, min_days, block_symbols, select_top_peers, schema
    )
    peers = top_k(candidates, ["symbol"], [F.desc("r"), "peer"], k)
    return peers.select("symbol", "place", "peer", "n_days", "r")


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def comovement_groups(
    closes: DataFrame,
    instruments: DataFrame,
    min_r: float = 0.5,
    min_days: int = 60,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Find connected components per industry, linking stocks with correlation >= ``min_r``.

    Each symbol gets its component's smallest symbol, the component's size and its own link count.
    """

    def find_tile_components(
        symbols: pa.ChunkedArray, blocks: Iterator[_CorrelationBlock]
    ) -> pa.Table:
        adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
        for block in blocks:
            adjacency[np.ix_(block.own, block.others)] = block.r >= min_r
        labels = symbols.take(_label_components(adjacency))
        return pa.table(
            {"symbol": symbols, "least": labels, "n_links": adjacency.sum(axis=1)}
        )

    schema = "symbol string, least string, n_links bigint"
    returns = daily_returns(closes)
    tile_components = materialize(
        _map_tiles(
            returns, instruments, min_days, block_symbols, find_tile_components, schema
        )
    )
    per_symbol = tile_components.groupBy("symbol").agg(
        F.min("least").alias("node"), F.sum("n_links").alias("n_links")
    )
    # Merge components from different tiles that share a stock.
    components = connected_components(
        tile_components.join(per_symbol, "symbol"), "least", "node"
    )
    with_components = LookupTable(components, ["node"]).attach(per_symbol)
    memberships = materialize(
        closes.select("symbol")
        .distinct()
        .join(with_components, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("component", "node", "symbol").alias("group_symbol"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    group_sizes = memberships.groupBy("group_symbol").agg(
        F.count("*").alias("group_size")
    )
    with_sizes = LookupTable(group_sizes, ["group_symbol"]).attach(memberships)
    return with_sizes.select("symbol", "group_symbol", "group_size", "n_links")
