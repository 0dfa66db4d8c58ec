"""How many pit stops a race was worth, from its tyre wear and the time a stop costs.

Lap times are explained by driver, compound, lap number (fuel burns off) and the age of
the tyres on each compound. Deviations from each driver's means remove the driver
constants, so a race comes down to sums of products of seven columns, added up in
partial aggregates. Only these sums, one row per race, reach Python, which solves the
small system and looks for the quickest split of the race.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null, ns_to_ms
from pitwall.operators.current import current

COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
#: A constant and a slope on tyre age for each compound, and a slope on the lap number.
TERMS = [f"{kind}_{c}" for kind in ("constant", "wear") for c in COMPOUNDS] + ["lap"]
PAIRS = list(combinations_with_replacement(range(len(TERMS)), 2))
MOST_STOPS = 3


def race_sums(laps: DataFrame) -> DataFrame:
    """Per dry race: its length, used laps by compound, stop cost, and the sums that a fit of its lap times needs."""
    driver = Window.partitionBy("session_key", "DriverNumber")
    following = driver.orderBy("LapNumber")
    timed = current(laps, "laps", "r").select(
        "session_key", "DriverNumber", "LapNumber", "Compound", ns_to_ms("LapTime").alias("time"), nan_to_null("TyreLife").alias("age"),
        F.coalesce("IsAccurate", F.lit(False)).alias("accurate"), (F.col("TrackStatus") == "1").alias("clear"),
        F.col("PitInTime").isNotNull().alias("enters"), F.col("PitOutTime").isNotNull().alias("leaves"))
    used = F.col("accurate") & F.col("time").isNotNull() & F.col("age").isNotNull() & F.coalesce(F.col("Compound").isin(*COMPOUNDS), F.lit(False))
    out_lap = F.lead(F.when(F.col("leaves") & F.col("clear"), F.col("time"))).over(following)
    timed = timed.withColumns({"used": used, "stop": F.when(F.col("enters") & F.col("clear"), F.col("time") + out_lap)})

    on = {c: F.col("Compound") == c for c in COMPOUNDS}
    terms = {f"constant_{c}": F.when(on[c], 1.0).otherwise(0.0) for c in COMPOUNDS}
    terms |= {f"wear_{c}": F.when(on[c], F.col("age")).otherwise(0.0) for c in COMPOUNDS} | {"lap": F.col("LapNumber"), "y": F.col("time")}
    valued = timed.withColumns({name: F.when(F.col("used"), value) for name, value in terms.items()})
    centred = valued.withColumns({name: F.col(name) - F.avg(name).over(driver) for name in terms})
    total = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
    races = centred.groupBy("session_key").agg(
        F.max("LapNumber").cast("int").alias("length"), F.count_if(F.col("Compound").isin("INTERMEDIATE", "WET")).alias("wet"),
        F.array(*[F.count_if(F.col("used") & on[c]) for c in COMPOUNDS]).alias("used"),
        (F.avg("stop") - 2 * F.avg(F.when(F.col("used"), F.col("time")))).alias("cost"),
        F.array(*[total(TERMS[i], TERMS[j]) for i, j in PAIRS]).alias("products"), F.array(*[total(t, "y") for t in TERMS]).alias("with_time"))
    return races.where("wet = 0 and cost is not null").drop("wet")


def fitted_wear(used, products, with_time) -> dict[str, tuple[float, float]] | None:
    """Constant and wear per lap of each compound used, or None if the laps leave any of them open."""
    gram = np.zeros((len(TERMS), len(TERMS)))
    for (i, j), value in zip(PAIRS, products):
        gram[i, j] = gram[j, i] = value
    present = [k for k in range(len(COMPOUNDS)) if used[k]]
    if not present:
        return None
    # Constants count from the first compound's, as drivers have constants of their own.
    kept = [*present[1:], *[k + len(COMPOUNDS) for k in present], len(TERMS) - 1]
    scale = np.sqrt(np.maximum(np.diag(gram)[kept], 0))
    scale[scale < 1e-6] = np.inf
    values, vectors = np.linalg.eigh(gram[np.ix_(kept, kept)] / np.outer(scale, scale))
    fixed = values > 1e-10
    # A term is open if some direction that the laps say nothing about moves it; the lap slope may stay open.
    if (np.abs(vectors[:-1, ~fixed]) > 1e-5).any():
        return None
    solved = vectors[:, fixed] @ ((vectors[:, fixed].T @ (np.asarray(with_time)[kept] / scale)) / values[fixed]) / scale
    found = dict(zip(kept, solved))
    return {COMPOUNDS[k]: (found.get(k, 0.0), found[k + len(COMPOUNDS)]) for k in present}


def quickest_plans(length: int, wear: dict[str, tuple[float, float]], cost: float) -> list[tuple[int, float, str]]:
    """(stops, time lost to the best plan, plan) for each possible number of stops.

    Stints can come in any order at the same time; a plan names softer tyres first, then shorter stints.
    """
    laps = np.arange(length + 1)
    stint = np.array([constant * laps + slope * laps * (laps + 1) / 2 for constant, slope in wear.values()])
    names, best_on, single = list(wear), stint.argmin(axis=0), stint.min(axis=0)
    single[0] = np.inf
    times, last = [single], [laps]
    for _ in range(MOST_STOPS):
        options = [times[-1][n - laps[: n + 1]] + single[: n + 1] for n in laps]
        last.append(np.array([o.argmin() for o in options]))
        times.append(np.array([o.min() for o in options]))
    totals = [(stops, t[length] + stops * cost) for stops, t in enumerate(times) if np.isfinite(t[length])]
    least = min((t for _, t in totals), default=0.0)
    plans = []
    for stops, total in totals:
        left, stints = length, []
        for k in range(stops, -1, -1):
            n = int(last[k][left])
            stints.append((int(best_on[n]), n))
            left -= n
        plans.append((stops, float(total - least), ">".join(f"{names[c]} {n}" for c, n in sorted(stints))))
    return plans


def pit_strategy(laps: DataFrame) -> DataFrame:
    """The quickest plan with zero to three stops for every dry race, and the time it loses to the best of them.

    Races whose laps leave tyre wear, compound differences or the cost of a stop open have no row.
    """
    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for races in batches:
            rows = []
            for race in races.itertuples():
                wear = fitted_wear(race.used, race.products, race.with_time)
                if wear:
                    rows += [(race.session_key, *plan) for plan in quickest_plans(race.length, wear, race.cost)]
            yield pd.DataFrame(rows, columns=["session_key", "stops", "loss_ms", "plan"])

    return race_sums(laps).mapInPandas(planned, "session_key long, stops int, loss_ms double, plan string")
