"""Driver form in the driver-race features, worked out by hand on a few small races."""

from datetime import datetime

from pitwall import catalog, storage
from pitwall.plans import driver_race
from pitwall.plans.driver_race import driver_race_features
from pitwall.sources.raw import SCHEMAS, conform

FETCHED = datetime(2024, 12, 1)


def _table(spark, name, rows):
    """Rows given as dicts of raw columns; all others are NULL."""
    kinds = SCHEMAS[name]
    ddl = ", ".join(f"`{c}` {t.simpleString()}" for c, t in kinds.items())
    return conform(spark.createDataFrame([tuple(r.get(c) for c in kinds) for r in rows], ddl), name)


def test_form_counts_results_without_laps_and_covers_laps_without_result(spark):
    common = {"series": "s", "year": 2024, "session": "r", "collected_at": FETCHED}
    # Race 4 was driven first; race 5 has no known start.
    days = {1: 8, 2: 15, 3: 22, 4: 1, 5: None}
    driven = [(1, "7"), (1, "8"), (2, "8"), (3, "7"), (3, "8"), (4, "7"), (5, "7")]
    laps = [{**common, "session_key": s, "DriverNumber": d, "LapNumber": 1.0,
             "LapStartDate": days[s] and datetime(2024, 6, days[s])} for s, d in driven]
    finished = [(1, "7", None), (2, "7", 3.0), (3, "7", 12.0), (4, "7", 10.0), (5, "7", 1.0), (2, "8", 11.0)]
    results = [{**common, "session_key": s, "DriverNumber": d, "Position": p} for s, d, p in finished]
    df = driver_race_features(_table(spark, "laps", laps), _table(spark, "weather", []),
                              _table(spark, "session_results", results))
    got = {(r.session_key, r.driver_number): (r.position, r.experience, r.win_rate) for r in df.collect()}
    assert got == {
        (4, "7"): (10, 0, 0.0),
        (1, "7"): (None, 1, 1.0),
        # Race 2 counts though the driver has no laps there.
        (3, "7"): (12, 3, 2 / 3),
        (5, "7"): (1, 0, 0.0),
        # No result in race 1, so it adds nothing; nor has the driver one in race 3.
        (1, "8"): (None, 0, 0.0),
        (2, "8"): (11, 0, 0.0),
        (3, "8"): (None, 1, 0.0),
    }


def test_laps_are_summarised_in_fine_shuffles(spark, small, monkeypatch):
    used = []

    def store(session, rows, name):
        used.append({setting: session.conf.get(setting, None) for setting in storage.FINE_PARTS})
        return storage.materialize(session, rows, name)

    monkeypatch.setattr(driver_race, "materialize", store)
    assert catalog.driver_race_features(spark, small).count() > 0
    assert used == [storage.FINE_PARTS]
