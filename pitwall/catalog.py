"""Ready-to-run jobs over a folder of raw racing tables.

Each job takes a session and ``base``, the folder holding the raw tables as
``<base>/<table>.parquet`` (race_calendar, laps, weather, session_results,
session_drivers), and returns a DataFrame. Jobs that store data (lap
features, ingested sessions, merged results, form history, models) write
under the session's checkpoint directory, a fresh folder per run, and return
what they read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import storage
from pitwall.ml import evaluate, places, prepare, stats, train
from pitwall.ml.store import SETTINGS, TunedModels
from pitwall.operators.current import current
from pitwall.plans import championship, driver_race, effects, forecast, lap_features as lapf, race_reports, refresh, reports, results as res, strategy
from pitwall.sources import backlog, lake
from pitwall.sources import raw
from pitwall.streaming import live, live_forecast

HOLDOUT_YEAR = prepare.HOLDOUT_YEAR


def _path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return raw.read_table(spark, _path(base, table), table)


def _first_fetch(rows: DataFrame) -> DataFrame:
    """Rows of each session as they were first collected."""
    first = rows.groupBy("session_key").agg(F.min("collected_at").alias("collected_at"))
    return rows.join(first, ["session_key", "collected_at"], "left_semi")


def _session_tables(base: str) -> dict[str, str]:
    return {t: _path(base, t) for t in ("laps", "weather", "session_results", "session_drivers")}


# Raw tables and lake -------------------------------------------------------

def scan_laps_typed(spark: SparkSession, base: str) -> DataFrame:
    """Every stored lap row as typed snake-case columns with millisecond times."""
    return raw.scan_laps_typed(spark, _path(base, "laps"))


def scan_weather_typed(spark: SparkSession, base: str) -> DataFrame:
    """Every stored weather sample as typed snake-case columns."""
    return raw.scan_weather_typed(spark, _path(base, "weather"))


def filter_official_events(spark: SparkSession, base: str) -> DataFrame:
    """Official Grand Prix events of the calendar with their event slugs."""
    return lake.official_events(_read(spark, base, "race_calendar"))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, columns and numeric column means of every raw table, as stored."""
    return lake.table_profile({t: spark.read.parquet(_path(base, t)) for t in raw.TABLES})


def raw_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Stored type, NULL, NaN and empty-string counts of every raw column."""
    return lake.quality_report({t: spark.read.parquet(_path(base, t)) for t in raw.TABLES})


def sessions_with_laps(spark: SparkSession, base: str) -> DataFrame:
    """Sessions seen in weather, results or driver lists, and whether they have laps."""
    t = {n: _read(spark, base, n) for n in ("laps", "weather", "session_results", "session_drivers")}
    return lake.sessions_with_laps(t["laps"], t["weather"], t["session_results"], t["session_drivers"])


def raw_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of the stored session tables, also written as JSON lines."""
    manifest = lake.raw_manifest(
        {n: _read(spark, base, n) for n in ("laps", "weather", "session_results", "session_drivers")}
    )
    out = storage.workspace(spark, "raw_manifest")
    lake.write_manifest(manifest, out)
    return manifest


def lake_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, rows and megabytes per season and kind, with subtotals and a total."""
    return lake.lake_inventory(spark, _session_tables(base))


def collection_backlog(spark: SparkSession, base: str, years: list[int] | None = None, event: str | None = None) -> DataFrame:
    """Official sessions to collect again, because laps, weather, results or driver list are absent or lack drivers."""
    return backlog.collection_backlog({t: _read(spark, base, t) for t in raw.TABLES}, years, event)


def ingest_raw_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Store the current sessions of official events, one partitioned dataset per kind."""
    paths = {"race_calendar": _path(base, "race_calendar"), **_session_tables(base)}
    return lake.ingest_raw_sessions(spark, paths, storage.workspace(spark, "ingest"))


# Results ------------------------------------------------------------------

def finishing_band(spark: SparkSession, base: str) -> DataFrame:
    """Every current race result with its position and finishing band."""
    return res.finishing_bands(_read(spark, base, "session_results"))


def driver_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Driver number, code, names and team of every session's current results."""
    return res.driver_dimension(_read(spark, base, "session_results"))


def results_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Race results that a later fetch changed, old against new."""
    return res.results_revisions(_read(spark, base, "session_results"))


def results_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge result fetches into a stored current-results table.

    The first fetch of every session is merged first, then all fetches, then
    all fetches again; the last two steps show that later fetches replace
    earlier rows and that re-applying a fetch changes nothing.
    """
    fetches = _read(spark, base, "session_results")
    first = _first_fetch(fetches)
    where = storage.workspace(spark, "results_upsert")
    res.upsert_results(spark, first, where, 0)
    res.upsert_results(spark, fetches, where, 1)
    return res.upsert_results(spark, fetches, where, 2)


def race_order(spark: SparkSession, base: str) -> DataFrame:
    """Round number of each race within its series and season."""
    return res.race_order(_read(spark, base, "laps"))


def driver_form(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's experience, top-ten finishes and their ratio before every race."""
    return res.driver_form_report(_read(spark, base, "laps"), _read(spark, base, "session_results"))


def driver_form_carryover(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Form of the holdout season's races continued from a history of earlier ones, stored in ``where``."""
    results, starts = res.form_inputs(_read(spark, base, "laps"), _read(spark, base, "session_results"))
    where = where or storage.workspace(spark, "driver_form")
    before = results.where(F.col("year") < HOLDOUT_YEAR)
    res.continue_form(spark, before, starts, None, f"{where}/history=0")
    latest = results.where(F.col("year") == HOLDOUT_YEAR)
    return res.continue_form(spark, latest, starts, f"{where}/history=0", f"{where}/history=1")


def championship_standings(spark: SparkSession, base: str) -> DataFrame:
    """Points, wins and standing of every driver and team after each race of a season."""
    return championship.standings(_read(spark, base, "session_results"), _read(spark, base, "laps"))


def teammate_comparison(spark: SparkSession, base: str) -> DataFrame:
    """How often each of two teammates qualified and finished ahead in a season, and their mean race pace gap."""
    return championship.teammates(_read(spark, base, "session_results"), _read(spark, base, "laps"))


def race_report(spark: SparkSession, base: str) -> DataFrame:
    """Every driver of a race by name and team, with grid, finish, points, laps, best lap and pit stops."""
    return race_reports.race_report(_read(spark, base, "laps"), _read(spark, base, "session_results"), _read(spark, base, "session_drivers"))


# Laps ---------------------------------------------------------------------

def race_trace(spark: SparkSession, base: str) -> DataFrame:
    """On every race lap, each driver's time gap on track to the leader and to the car ahead."""
    return race_reports.race_trace(_read(spark, base, "laps"))


def pit_strategy(spark: SparkSession, base: str) -> DataFrame:
    """Quickest plan with zero to three pit stops for every dry race, and the time each loses."""
    return strategy.pit_strategy(_read(spark, base, "laps"))


def driver_car_effects(spark: SparkSession, base: str) -> DataFrame:
    """How much of the race pace is due to each driver and how much to each season's car, in percent."""
    return effects.driver_car_effects(_read(spark, base, "laps"))


def booleans_to_int(spark: SparkSession, base: str) -> DataFrame:
    """The true/false flags of every current lap as integers, for numeric tables."""
    return reports.lap_flags(_read(spark, base, "laps"))


def current_laps(spark: SparkSession, base: str) -> DataFrame:
    """The latest fetch of every session's laps, each lap once."""
    return reports.current_laps(_read(spark, base, "laps"))


def track_status_to_int(spark: SparkSession, base: str) -> DataFrame:
    """Each current lap's track status as text and as an integer."""
    return reports.track_status_codes(_read(spark, base, "laps"))


def lap_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-lap race features, stored by season and read back."""
    return lapf.build_lap_features(spark, _read(spark, base, "laps"),
                                   storage.workspace(spark, "lap_features"))


def rewrite_season_lap_features(spark: SparkSession, base: str, season: int = 2023) -> DataFrame:
    """Store all seasons' lap features, then recompute one season twice; rows per stored year."""
    laps = _read(spark, base, "laps")
    where = storage.workspace(spark, "lap_features")
    lapf.write_by_season(lapf.lap_features(laps), where)
    for _ in range(2):
        lapf.write_by_season(lapf.lap_features(laps, years=[season]), where)
    return lapf.read_stored(spark, where).groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def asof_join_weather(spark: SparkSession, base: str) -> DataFrame:
    """Every current lap with the latest weather sample of its session at or before it."""
    laps = raw.typed_laps(current(_read(spark, base, "laps"), "laps"))
    weather = raw.typed_weather(current(_read(spark, base, "weather"), "weather"))
    lw = driver_race.laps_with_weather(laps, weather)
    return lw.select("session_key", "driver_number", "lap_number", "time_ms", "weather_time_ms",
                     *driver_race.WEATHER_FIELDS)


def tyre_change_count(spark: SparkSession, base: str) -> DataFrame:
    """Race laps on a brand-new tyre (tyre life 1) per driver and race, the tyre-change measure."""
    return reports.tyre_change_count(_read(spark, base, "laps"))


def stint_time(spark: SparkSession, base: str) -> DataFrame:
    """Per driver, race and stint: total pit-out clock minus total pit-in clock, in ms."""
    return reports.stint_time(_read(spark, base, "laps"))


def avg_stint_time(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each driver's per-stint pit-out minus pit-in time over a race's stints."""
    return reports.avg_stint_time(_read(spark, base, "laps"))


def category_mode(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent tyre compound and track status of each driver's race, ties to the smallest."""
    return reports.category_mode(_read(spark, base, "laps"))


def pit_stop_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Pit stops, mean time in the pit lane and compounds in stint order per driver and race."""
    return reports.pit_stop_analysis(_read(spark, base, "laps"))


def overtaking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Places gained, lost and net between consecutive positioned laps per driver and race."""
    return reports.overtaking_metrics(_read(spark, base, "laps"))


def compound_performance(spark: SparkSession, base: str) -> DataFrame:
    """Laps, mean pace and lap-time slope on tyre life per race and compound, pit laps left out."""
    return reports.compound_performance(_read(spark, base, "laps"))


def weather_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per race: wet-minus-dry lap pace and lap-time slope on track temperature, with as-of weather."""
    return reports.weather_impact(_read(spark, base, "laps"), _read(spark, base, "weather"))


def driver_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Standard deviation and coefficient of variation of lap and sector times per driver and race."""
    return reports.driver_consistency(_read(spark, base, "laps"))


def stint_summary(spark: SparkSession, base: str) -> DataFrame:
    """Compound, lap span, laps, pace without pit laps and end tyre age per driver, race and stint."""
    return reports.stint_summary(_read(spark, base, "laps"))


def fastest_laps_top_k(spark: SparkSession, base: str) -> DataFrame:
    """The three fastest valid laps of every session (a top-k report: the limit is the feature)."""
    return reports.fastest_laps_top_k(_read(spark, base, "laps"), 3)


def race_pace_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Drivers ranked by mean pace without pit laps in each race, against their finishing position."""
    return reports.race_pace_ranking(_read(spark, base, "laps"), _read(spark, base, "session_results"))


def team_season_pace(spark: SparkSession, base: str) -> DataFrame:
    """Race laps and mean gap to each race's fastest lap (%) per series, season and team."""
    return reports.team_season_pace(_read(spark, base, "laps"))


def team_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Race entries, classified finishes, retirements, retired share and most
    frequent retirement cause per series, season and team."""
    return res.team_reliability(_read(spark, base, "session_results"))


def qualifying_pace(spark: SparkSession, base: str) -> DataFrame:
    """Q1/Q2/Q3 and best qualifying time of every driver and qualifying session,
    with the gap to the session's best time, for comparing one-lap pace with race pace."""
    return res.qualifying_pace(_read(spark, base, "session_results"))


def weather_session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Weather profile of every session from its samples: count, means, extremes, wet share."""
    return reports.weather_session_summary(_read(spark, base, "weather"))


def unmatched_weather_laps(spark: SparkSession, base: str) -> DataFrame:
    """Laps per session that get no weather sample in the as-of match, by cause."""
    return reports.unmatched_weather_laps(_read(spark, base, "laps"), _read(spark, base, "weather"))


def lap_time_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of race lap times per event (mergeable sketches)."""
    return reports.lap_time_quantiles_approx(_read(spark, base, "laps"))


def approx_team_reach(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct drivers and laps per team over every stored row (HyperLogLog)."""
    return reports.approx_team_reach(_read(spark, base, "laps"))


# Driver-race features and models -------------------------------------------

def driver_race_features(spark: SparkSession, base: str) -> DataFrame:
    """One feature row per driver and race."""
    return driver_race.driver_race_features(
        _read(spark, base, "laps"), _read(spark, base, "weather"), _read(spark, base, "session_results")
    )


def refresh_driver_race_features(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Bring the driver-race features stored in ``where`` up to date; rows added, changed and removed per race.

    Where nothing is stored yet, the seasons before the holdout are stored first, as first collected.
    """
    tables = [_read(spark, base, t) for t in ("laps", "weather", "session_results")]
    where = where or storage.workspace(spark, "driver_race_features")
    if refresh.stored_features(spark, where) is None:
        refresh.refresh_features(spark, *[_first_fetch(t.where(F.col("year") < HOLDOUT_YEAR)) for t in tables], where)
    return refresh.refresh_features(spark, *tables, where)


def driver_race_features_qualifying(spark: SparkSession, base: str) -> DataFrame:
    """Driver-race features with the same weekend's qualifying position, best
    time and gap to the best, so a model sees one-lap pace apart from the grid."""
    results = _read(spark, base, "session_results")
    features = driver_race.driver_race_features(_read(spark, base, "laps"), _read(spark, base, "weather"), results)
    return features.join(res.weekend_qualifying(results), ["session_key", "driver_number"], "left").select(
        *driver_race.DRIVER_RACE_COLUMNS, *res.QUALIFYING_FEATURES
    )


def _banded_rows(spark: SparkSession, base: str) -> DataFrame:
    """Driver-race rows with their band, computed once and stored for the fits that follow."""
    return storage.materialize(spark, prepare.with_band(driver_race_features(spark, base)))


def _model_rows(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return prepare.split_by_season(_banded_rows(spark, base), HOLDOUT_YEAR)


def model_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Numeric model table of all driver-race rows, encoded with training statistics."""
    rows = _banded_rows(spark, base)
    tr, _ = prepare.split_by_season(rows, HOLDOUT_YEAR)
    return prepare.fitted_matrix(tr, rows)


def align_holdout_to_training(spark: SparkSession, base: str) -> DataFrame:
    """The holdout's model table with exactly the training table's columns and types."""
    tr, ho = _model_rows(spark, base)
    train_matrix = prepare.fitted_matrix(tr, tr)
    return prepare.align_to(prepare.fitted_matrix(tr, ho), train_matrix.schema)


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    """Training means of the numeric features and the NULLs each fills."""
    return prepare.impute_report(prepare.with_band(driver_race_features(spark, base)), HOLDOUT_YEAR)


def one_hot_compound(spark: SparkSession, base: str) -> DataFrame:
    """First-lap compound indicators over the training vocabulary, in long form."""
    rows = _banded_rows(spark, base)
    tr, _ = prepare.split_by_season(rows, HOLDOUT_YEAR)
    return prepare.one_hot_long(rows, prepare.compound_values(tr))


def label_encode_team(spark: SparkSession, base: str) -> DataFrame:
    """Team index by training frequency for every driver-race row."""
    rows = _banded_rows(spark, base)
    tr, _ = prepare.split_by_season(rows, HOLDOUT_YEAR)
    return prepare.team_encoder(tr).transform(rows).select(*prepare.KEY, "team_id", "team_index")


def index_label(spark: SparkSession, base: str) -> DataFrame:
    """Class index of every band by training frequency."""
    tr, _ = _model_rows(spark, base)
    return prepare.label_table(tr)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric features."""
    return stats.correlation_matrix(stats.filled_features(_banded_rows(spark, base)))


def target_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every numeric feature with the finishing band."""
    return stats.target_correlation(stats.filled_features(_banded_rows(spark, base)))


def top_correlated_features(spark: SparkSession, base: str, k: int = 32) -> DataFrame:
    """Features ranked by absolute correlation with the band, the first ``k``."""
    return stats.top_correlated(stats.target_correlation(
        stats.filled_features(_banded_rows(spark, base))), k)


def _grid_predictions(spark: SparkSession, base: str) -> DataFrame:
    results = current(_read(spark, base, "session_results"), "session_results", "r")
    return evaluate.grid_band_predictions(
        results.select(F.col("Position").alias("position"), F.col("GridPosition").alias("grid_position"))
    )


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted precision and recall of the grid-position band."""
    return evaluate.classification_metrics(_grid_predictions(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """True against grid-predicted band counts, zero-filled."""
    return evaluate.confusion_matrix(_grid_predictions(spark, base))


def per_class_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of each true band under the grid-position predictor."""
    return evaluate.per_class_metrics(_grid_predictions(spark, base))


def label_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Percent correct per true band under the grid-position predictor."""
    return evaluate.label_accuracy(_grid_predictions(spark, base))


def _tuned(spark: SparkSession, base: str, where: str | None, *names: str) -> TunedModels:
    """The tuned models in ``where``, or in a new folder; those missing there are tuned first."""
    models = TunedModels(spark, where or storage.workspace(spark, "tuned_models"))
    models.tune_missing(lambda: _model_rows(spark, base)[0], *names)
    return models


def train_random_forest(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Cross-validated accuracy of the random forest grid; the best is refitted and saved in ``where``."""
    return _tuned(spark, base, where, "random_forest").settings("random_forest")


def train_logistic_regression(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Cross-validated accuracy of the logistic regression grid; the best is refitted and saved in ``where``."""
    return _tuned(spark, base, where, "logistic_regression").settings("logistic_regression")


def train_decision_tree(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Cross-validated accuracy of the decision tree grid; the best is refitted and saved in ``where``."""
    return _tuned(spark, base, where, "decision_tree").settings("decision_tree")


def best_params(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Winning hyper-parameters of the three tuned classifiers, taken from ``where`` if they are there."""
    models = _tuned(spark, base, where, *SETTINGS)
    rows = [(name, setting, str(value)) for name in SETTINGS for setting, value in models.best_settings(name).items()]
    rows.append(("logistic_regression", "max_iter", str(train.logistic_regression().getMaxIter())))
    return spark.createDataFrame(rows, "model string, param string, value string")


def tuned_models_holdout(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Accuracy of each tuned classifier per true band on the holdout season, scored with the models as loaded from ``where``."""
    models = _tuned(spark, base, where, *SETTINGS)
    holdout = storage.materialize(spark, prepare.labelled(_model_rows(spark, base)[1]))
    scored = [evaluate.label_accuracy(train.predict(models.model(name), holdout), prepare.BAND, train.PREDICTED)
              .select(F.lit(name).alias("model"), "band", "total", "correct", "accuracy_pct") for name in SETTINGS]
    return reduce(DataFrame.unionByName, scored)


def predict_holdout(spark: SparkSession, base: str) -> DataFrame:
    """True and predicted band of every holdout driver-race, from a model of earlier seasons."""
    tr, ho = _model_rows(spark, base)
    model = train.fit(tr, train.random_forest(20, 5))
    return train.predict(model, ho).select(*prepare.KEY, prepare.BAND, train.PREDICTED)


def race_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Finishing band of every driver of the holdout season, forecast from what was known before each race started."""
    known = storage.materialize(spark, forecast.known_before(_read(spark, base, "session_results"), _read(spark, base, "laps")))
    earlier, coming = prepare.split_by_season(known, HOLDOUT_YEAR)
    model = train.fit(earlier, train.random_forest(60, 6), categories=False, candidates=forecast.FEATURES)
    chance = vector_to_array("probability")[F.col("prediction").cast("int")]
    return train.predict(model, coming).select(*prepare.KEY, prepare.BAND, train.PREDICTED, chance.alias("probability"))


def qualifying_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Order of every qualifying session of the holdout season, forecast from its entries and earlier sessions."""
    known = storage.materialize(spark, forecast.before_qualifying(_read(spark, base, "session_results"), _read(spark, base, "laps")))
    earlier, coming = prepare.split_by_season(known, HOLDOUT_YEAR)
    return places.forecast_order(earlier, coming, forecast.PLACE_FEATURES)


def model_save_load(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Holdout predictions of the tuned random forest and of a copy saved twice and loaded, side by side."""
    ho = _model_rows(spark, base)[1]
    model = _tuned(spark, base, where, "random_forest").model("random_forest")
    copy = storage.workspace(spark, "model_random_forest")
    for _ in range(2):
        train.save(model, copy)
    before = train.predict(model, ho).select(*prepare.KEY, F.col(train.PREDICTED).alias("predicted_before"))
    after = train.predict(train.load(copy), ho).select(*prepare.KEY, F.col(train.PREDICTED).alias("predicted_after"))
    return before.join(after, list(prepare.KEY))


def time_based_cv(spark: SparkSession, base: str) -> DataFrame:
    """Walk-forward accuracy: each season scored by a forest trained on all earlier seasons."""
    rows = prepare.labelled(_banded_rows(spark, base))
    return stats.walk_forward(spark, rows, range(2020, HOLDOUT_YEAR + 1))


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Features ranked by importance in a forest of the finishing band."""
    tr, _ = _model_rows(spark, base)
    return stats.importance_table(spark, train.fit(tr, train.random_forest(20, 10), categories=False), tr)


def train_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Holdout accuracy of one-against-rest boosted trees against the majority band."""
    tr, ho = _model_rows(spark, base)
    return train.holdout_report(tr, ho, train.fit(tr, train.boosted_trees(), categories=False))


def train_neural_network(spark: SparkSession, base: str) -> DataFrame:
    """Holdout accuracy of a one-hidden-layer perceptron against the majority band."""
    tr, ho = _model_rows(spark, base)
    classes = len(prepare.fit_label_order(tr))
    net = train.perceptron(len(prepare.numeric_features(tr)), classes)
    return train.holdout_report(tr, ho, train.fit(tr, net, scale=True, categories=False))


# Streams ------------------------------------------------------------------
# A run given the ``where`` of an earlier one goes on where that one stopped.

def stream_lap_ingest(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Stream the laps table into a stored table of current laps; the table once all rows arrived."""
    return live.run_lap_ingest(spark, _path(base, "laps"), where or storage.workspace(spark, "stream_laps"))


def stream_live_race_summary(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Stream race laps into a live per-driver summary; the summary once all rows arrived."""
    return live.run_race_summary(spark, _path(base, "laps"), where or storage.workspace(spark, "stream_summary"))


def stream_weather_latest(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Stream weather samples, keeping every session's latest reading."""
    return live.run_weather_latest(spark, _path(base, "weather"), where or storage.workspace(spark, "stream_weather"))


def stream_live_forecast(spark: SparkSession, base: str, where: str | None = None) -> DataFrame:
    """Forecast finishing bands of the holdout season's races as their laps stream in; the forecasts once all laps arrived."""
    known = forecast.known_before(_read(spark, base, "session_results"), _read(spark, base, "laps"))
    return live_forecast.run_live_forecast(spark, _path(base, "laps"), where or storage.workspace(spark, "stream_forecast"), known, HOLDOUT_YEAR)
