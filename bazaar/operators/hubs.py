"""Where carrier hubs should stand so that parcels travel the shortest way."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import EARTH_RADIUS_KM, haversine_km, is_live
from bazaar.session import cut_lineage

#: The states most often late.
HUB_STATES = ("AL", "CE", "MA", "PI", "SE")
#: Zips that one step compares with all others.
BLOCK = 64


def orders_by_zip(orders: DataFrame, customers: DataFrame, states: tuple[str, ...] = HUB_STATES) -> DataFrame:
    """Live orders per zip prefix of buyers in ``states`` whose place is known."""
    buyers = customers.where(F.col("state").isin(*states) & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return (orders.where(is_live()).select("customer_id").join(buyers, "customer_id").groupBy("zip_code_prefix")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("lat").alias("lat"), F.min("lng").alias("lng")))


def _km(lat: np.ndarray, lng: np.ndarray, lats: np.ndarray, lngs: np.ndarray) -> np.ndarray:
    a, b = np.radians(lat)[:, None], np.radians(lats)[None, :]
    turn = np.radians(lngs)[None, :] - np.radians(lng)[:, None]
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(turn / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(h)))


def regional_hubs(zips: DataFrame, hubs: int = 3, gain: float = 0.001) -> DataFrame:
    """Each zip's nearest of ``hubs`` hubs, chosen so that orders times kilometres are low.

    ``zips`` has zip_code_prefix, orders, lat and lng. Hubs are added one by one where they save most. Then single hubs
    move as long as a move saves more than the share ``gain``. Every zip is tried as a place for each hub;
    Spark deals these trials over its tasks. All tasks know all zips, of which five digits allow 100,000.
    """
    zips = cut_lineage(zips.select("zip_code_prefix", F.col("orders").cast("bigint"), "lat", "lng"))
    known = zips.orderBy("zip_code_prefix").toPandas()
    lats, lngs, weights = (known[c].to_numpy(float) for c in ("lat", "lng", "orders"))
    if not len(known):
        return zips.select("zip_code_prefix", "orders", F.lit(None).cast("string").alias("hub_zip"), F.lit(None).cast("double").alias("distance_km"))

    spread = zips.repartition(max(1, -(-len(known) // 1000)), "zip_code_prefix")

    def best(kept: list[list[int]]) -> tuple[float, int, int]:
        """The least total of one more hub beside any list of ``kept`` ones: total, which list, and the new hub."""
        near = [_km(lats[k], lngs[k], lats, lngs).min(axis=0) if k else np.full(len(lats), np.inf) for k in kept]

        def totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for start in range(0, len(frame), BLOCK):
                    part = frame.iloc[start:start + BLOCK]
                    km = _km(part["lat"].to_numpy(float), part["lng"].to_numpy(float), lats, lngs)
                    for i, others in enumerate(near):
                        yield pd.DataFrame({"total": np.minimum(km, others) @ weights, "beside": i, "zip": part["zip_code_prefix"].to_numpy()})

        found = spread.mapInPandas(totals, "total double, beside int, zip string").orderBy("total", "beside", "zip").first()
        return found["total"], found["beside"], int(np.searchsorted(known["zip_code_prefix"].to_numpy(str), found["zip"]))

    chosen, total = [], np.inf
    if len(known) <= hubs:
        chosen = list(range(len(known)))
    while len(chosen) < min(hubs, len(known)):
        total, _, new = best([chosen])
        if new in chosen:  # nothing is left to save, so any other zip will do
            new = next(i for i in range(len(known)) if i not in chosen)
        chosen.append(new)
    while len(known) > hubs:
        moved, left, new = best([[h for h in chosen if h != gone] for gone in chosen])
        if not moved < total * (1 - gain):
            break
        total, chosen[left] = moved, new
    places = F.array(*[F.struct(F.lit(float(lats[h])).alias("lat"), F.lit(float(lngs[h])).alias("lng"),
                                F.lit(str(known["zip_code_prefix"][h])).alias("zip")) for h in chosen])
    served = F.array_min(F.transform(places, lambda h: F.struct(
        haversine_km("lat", "lng", h["lat"], h["lng"]).alias("km"), (h["zip"] != F.col("zip_code_prefix")).alias("other"), h["zip"].alias("zip"))))
    return zips.withColumn("hub", served).select("zip_code_prefix", "orders", F.col("hub.zip").alias("hub_zip"), F.col("hub.km").alias("distance_km"))
