"""Schools to compare an institution with: those most like it in size and in local living costs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHOOL = ["institution", "location", "academic_year"]
N_PEERS = 10
#: Distances that differ by less count as equal.
SAME_DISTANCE = 1e-9
#: Schools whose distances to all others of their year are held at once.
BLOCK_SCHOOLS = 256


def _spread_to_one(values: np.ndarray) -> np.ndarray:
    """``values`` divided by their standard deviation; zeros if all are equal."""
    return values / values.std() if np.ptp(values) > 0 else np.zeros(len(values))


def nearest_places(places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``places`` the ``n`` nearest other rows and their distances; ties go to the earlier row."""
    found, far = [], []
    for at in range(0, len(places), BLOCK_SCHOOLS):
        own = places[at : at + BLOCK_SCHOOLS]
        distances = np.sqrt(((own[:, None] - places[None]) ** 2).sum(axis=2))
        distances[np.arange(len(own)), np.arange(at, at + len(own))] = np.inf
        order = np.argsort(distances, axis=1, kind="stable")
        ordered = np.take_along_axis(distances, order, axis=1)[:, :-1]  # without the row itself
        order = order[:, :-1]
        level = np.cumsum(np.diff(ordered, axis=1, prepend=ordered[:, :1]) >= SAME_DISTANCE, axis=1)
        first = np.argsort(level * len(places) + order, axis=1)[:, :n]
        found.append(np.take_along_axis(order, first, axis=1))
        far.append(np.take_along_axis(ordered, first, axis=1))
    return np.concatenate(found), np.concatenate(far)


def comparison_schools(ratios: DataFrame, n_peers: int = N_PEERS) -> DataFrame:
    """The most similar institutions of each institution and year, the nearest first, with both living-wage ratios.

    ``ratios`` are those of ``institution_living_wage_ratios``.  Schools are alike
    if they have about as many students with a stipend and about the same local
    living wage, both on a logarithmic scale and in standard deviations of the
    year's schools.  The ratios shown are those of 12-month PhD stipends.  Schools
    without students or without a known living wage are left out.  A year's schools
    are compared in one task: the directory of institutions bounds their number,
    however many students report.
    """
    phd = (F.col("degree") == F.lit("PhD")) & (F.col("term_months") == 12)
    schools = (
        ratios.groupBy(*SCHOOL)
        .agg(F.sum("n_students").alias("size"), F.max("living_wage").alias("living_wage"), F.max(F.when(phd, F.col("lw_ratio"))).alias("lw_ratio"))
        .filter("size > 0 and living_wage > 0")
        .select(*SCHOOL, F.log("size").alias("size"), F.log("living_wage").alias("living_wage"), "lw_ratio")
    )

    def compare(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values(SCHOOL[:2], ignore_index=True)
        places = np.stack([_spread_to_one(year[c].to_numpy()) for c in ("size", "living_wage")], axis=1)
        peers, distances = nearest_places(places, n_peers)
        rows = year.loc[np.repeat(year.index, peers.shape[1]), [*SCHOOL, "lw_ratio"]].reset_index(drop=True)
        others = year.loc[peers.ravel()].reset_index(drop=True)
        return rows.assign(
            rank=np.tile(np.arange(1, peers.shape[1] + 1), len(year)),
            peer=others["institution"],
            peer_location=others["location"],
            distance=distances.ravel(),
            peer_lw_ratio=others["lw_ratio"],
        )[_COLUMNS]

    found = schools.groupBy("academic_year").applyInPandas(compare, ", ".join(f"{c} {_KINDS.get(c, 'string')}" for c in _COLUMNS))
    known = lambda c: F.when(~F.isnan(c), F.col(c))  # pandas has no null among numbers
    return found.withColumns({c: known(c) for c in ("lw_ratio", "peer_lw_ratio")})


_COLUMNS = [*SCHOOL, "rank", "peer", "peer_location", "distance", "lw_ratio", "peer_lw_ratio"]
_KINDS = {"rank": "int", "distance": "double", "lw_ratio": "double", "peer_lw_ratio": "double"}
