"""Rating jobs: parsing, evaluation splits and the ALS recommender.

``rating_lines`` holds ``user::movie::rating::epoch_seconds`` lines.  Splits
order ratings by ``user_id, movie_id, ts, rating``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import recommend, similar_items, splits
from strata.session import cut_lineage, read_table, work_path
from strata.sources import formats, records

ORDER = ["user_id", "movie_id", "ts", "rating"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
FOLDS = 5
HOLDOUT_SETS = {"ra": (1, 10), "rb": (11, 20)}
HOLDOUT_CAP = 1000
# Stable factorization settings used for evaluation and recommendation.
EVAL_ITERATIONS = 10
EVAL_REGULARIZATION = 0.1
SEED = 11
#: Iterations and regularization among which the best model is chosen.
SETTINGS = [(5, 0.01), (5, 0.1), (10, 0.01), (10, 0.1)]
#: Id of a person who has ratings of their own, but none in the data.
NEWCOMER = 0


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid ratings."""
    return records.valid_ratings(rating_lines(spark, tables_dir))


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line typed, malformed ones flagged instead of failing the job."""
    return records.parse_ratings(rating_lines(spark, tables_dir), on_error=records.KEEP)


PARSE_RATING_LINES_SQL = """
WITH parts AS (SELECT value, string_split(value, '::') AS p FROM rating_lines),
typed AS (
  SELECT value, len(p) AS n, TRY_CAST(p[1] AS INTEGER) AS u, TRY_CAST(p[2] AS INTEGER) AS m,
         TRY_CAST(p[3] AS FLOAT) AS r, TRY_CAST(p[4] AS BIGINT) AS t FROM parts),
checked AS (
  SELECT *, coalesce(n = 4 AND u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL
                     AND t IS NOT NULL AND NOT isnan(r), false) AS ok FROM typed)
SELECT value, CASE WHEN ok THEN u END AS user_id, CASE WHEN ok THEN m END AS movie_id,
       CASE WHEN ok THEN r END AS rating, CASE WHEN ok THEN t END AS ts, ok AS valid
FROM checked
"""

_VALID_SQL = (
    "valid AS (SELECT user_id, movie_id, rating, ts FROM ("
    + PARSE_RATING_LINES_SQL
    + ") WHERE valid)"
)


def with_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.contiguous_folds(ratings(spark, tables_dir), ORDER, FOLDS)


def ratings_contiguous_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating with its contiguous fold 1..5."""
    return with_folds(spark, tables_dir).select(*RATING_COLUMNS, "fold")


RATINGS_CONTIGUOUS_FOLDS_SQL = f"""
WITH {_VALID_SQL},
total AS (SELECT count(*) AS n FROM valid),
numbered AS (SELECT *, row_number() OVER (ORDER BY user_id, movie_id, ts, rating) AS r FROM valid)
SELECT user_id, movie_id, rating, ts,
       CAST(CASE WHEN total.n // 5 = 0 THEN 5 ELSE least(5, (r - 1) // (total.n // 5) + 1) END
            AS INTEGER) AS fold
FROM numbered, total
"""


def ratings_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets ra (positions 1-10 test) and rb (11-20 test) of every user."""
    return splits.holdout_per_key(
        ratings(spark, tables_dir).select(*RATING_COLUMNS), "user_id", ORDER[1:], HOLDOUT_SETS
    ).select("set", *RATING_COLUMNS, "role")


RATINGS_HOLDOUT_SPLIT_SQL = f"""
WITH {_VALID_SQL},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, ts, rating) AS pos FROM valid)
SELECT 'ra' AS set, user_id, movie_id, rating, ts,
       CASE WHEN pos BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS role FROM numbered
UNION ALL
SELECT 'rb' AS set, user_id, movie_id, rating, ts,
       CASE WHEN pos BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END AS role FROM numbered
"""


def ratings_holdout_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 1-10 of every user are test until 1,000 test ratings are taken."""
    return splits.holdout_per_key(
        ratings(spark, tables_dir).select(*RATING_COLUMNS), "user_id", ORDER[1:],
        {"capped": (1, 10)}, max_test=HOLDOUT_CAP,
    ).select(*RATING_COLUMNS, "role")


RATINGS_HOLDOUT_CAPPED_SQL = f"""
WITH {_VALID_SQL},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, ts, rating) AS pos FROM valid),
walked AS (
  SELECT *, sum(CASE WHEN pos <= 10 THEN 1 ELSE 0 END)
              OVER (ORDER BY user_id, movie_id, ts, rating, pos ROWS UNBOUNDED PRECEDING) AS taken
  FROM numbered)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN pos <= 10 AND taken <= 1000 THEN 'test' ELSE 'train' END AS role
FROM walked
"""


def _fit(train: DataFrame, iterations: int = EVAL_ITERATIONS, reg: float = EVAL_REGULARIZATION):
    return recommend.fit_als(train, recommend.DEFAULT_RANK, iterations, reg, SEED)


def predict_held_out_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on folds 1-4 and predict the fold-5 ratings of known users and movies."""
    folded = cut_lineage(with_folds(spark, tables_dir))
    model = _fit(folded.filter(F.col("fold") < FOLDS))
    held_out = folded.filter(F.col("fold") == FOLDS)
    return recommend.predict(model, held_out).select(
        "user_id", "movie_id", "rating", F.col("prediction").cast("float").alias("prediction")
    )


def als_fold_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated error over the five contiguous folds.

    Fold sizes come from one grouped count (five rows); each fold then costs
    one fit and one aggregate over its predictions.
    """
    folded = cut_lineage(with_folds(spark, tables_dir))
    sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    rows = []
    for fold in range(1, FOLDS + 1):
        train = folded.filter(F.col("fold") != fold)
        test = folded.filter(F.col("fold") == fold)
        model = _fit(train)
        errors = recommend.prediction_errors(recommend.predict(model, test), train)
        counts = errors.select(
            F.lit(fold).cast("int").alias("fold"),
            F.lit(total - sizes.get(fold, 0)).cast("long").alias("train_rows"),
            F.lit(sizes.get(fold, 0)).cast("long").alias("test_rows"),
            F.col("test_rows").cast("long").alias("predicted"),
            "rmse",
        )
        rows.append(cut_lineage(counts))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _all_ratings_model(spark: SparkSession, tables_dir: str):
    return _fit(cut_lineage(ratings(spark, tables_dir)))


def recommend_movies_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 movies for every user."""
    return recommend.recommend_movies(_all_ratings_model(spark, tables_dir), 10)


def recommend_users_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users for every movie."""
    return recommend.recommend_users(_all_ratings_model(spark, tables_dir), 10)


def rating_factor_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and movie factor tables of the factorization over all ratings."""
    return recommend.factor_tables(_all_ratings_model(spark, tables_dir))


def run_recommender(
    spark: SparkSession, lines: DataFrame, out_dir: str | None = None,
    rank: int = recommend.DEFAULT_RANK, iterations: int = recommend.DEFAULT_ITERATIONS,
    reg: float = recommend.DEFAULT_REGULARIZATION, seed: int = SEED, on_error: str = records.FAIL,
) -> DataFrame:
    """The recommender job: parse, split 80/20 by a seeded hash, fit, evaluate.

    Writes the top 10 movies per user and users per movie below ``out_dir``
    when given; returns the held-out error row.
    """
    parsed = records.parse_ratings(lines, on_error=on_error)
    if on_error == records.KEEP:
        parsed = parsed.filter("valid")
    typed = cut_lineage(
        splits.hash_split(parsed.select(*RATING_COLUMNS), [0.8, 0.2], seed, ["train", "test"])
    )
    train = typed.filter(F.col("split") == "train")
    model = recommend.fit_als(train, rank, iterations, reg, seed)
    errors = recommend.prediction_errors(
        recommend.predict(model, typed.filter(F.col("split") == "test")), train
    )
    if out_dir:
        recommend.recommend_movies(model, 10).write.parquet(f"{out_dir}/movies_per_user")
        recommend.recommend_users(model, 10).write.parquet(f"{out_dir}/users_per_movie")
    return errors


def movie_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the default factorization, with recommendations written out."""
    out_dir = work_path(spark, "movie_recommendation")
    return run_recommender(spark, rating_lines(spark, tables_dir), out_dir, on_error=records.KEEP)


def rating_sets(ratings: DataFrame) -> DataFrame:
    """Each rating once per evaluation split, with the ``file`` it belongs in.

    ``r1.test`` to ``r5.test`` are the contiguous folds, ``ra.test`` and
    ``rb.test`` the per-user holdouts; the ``.train`` file of each has the rest.
    """
    folded = splits.contiguous_folds(ratings, ORDER, FOLDS)
    role = F.when(F.col("fold") == F.col("split"), "test").otherwise("train")
    folds = folded.withColumn("split", F.explode(F.sequence(F.lit(1), F.lit(FOLDS)))).select(
        F.concat(F.lit("r"), "split", F.lit("."), role).alias("file"), *RATING_COLUMNS
    )
    held_out = splits.holdout_per_key(ratings, "user_id", ORDER[1:], HOLDOUT_SETS)
    return folds.unionByName(held_out.select(F.concat_ws(".", "set", "role").alias("file"), *RATING_COLUMNS))


def write_split_files(lines: DataFrame, out_dir: str, on_error: str = records.FAIL) -> DataFrame:
    """Write the train and test ratings of every split as rating lines below
    ``<out_dir>/file=<name>/``; return the lines, users and movies of each file.

    ``out_dir`` must be new. A file without ratings has no folder, but a row.
    """
    parsed = records.parse_ratings(lines, on_error=on_error)
    if on_error == records.KEEP:
        parsed = parsed.filter("valid")
    sets = cut_lineage(rating_sets(cut_lineage(parsed.select(*RATING_COLUMNS))))
    sets.select("file", records.rating_line().alias("value")).write.partitionBy("file").text(out_dir)
    names = [f"r{s}.{role}" for s in (*range(1, FOLDS + 1), "a", "b") for role in ("train", "test")]
    held = sets.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    )
    files = lines.sparkSession.createDataFrame([(name,) for name in names], "file string")
    return files.join(held, "file", "left").fillna(0)


def rating_split_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the files of all rating splits and report what each holds."""
    return write_split_files(rating_lines(spark, tables_dir), work_path(spark, "rating_splits"), records.KEEP)


RATING_SPLIT_FILES_SQL = f"""
WITH folds AS ({RATINGS_CONTIGUOUS_FOLDS_SQL}), holdouts AS ({RATINGS_HOLDOUT_SPLIT_SQL}),
names AS (
  SELECT 'r' || s || '.' || role AS file
  FROM unnest(['1', '2', '3', '4', '5', 'a', 'b']) AS a(s), unnest(['train', 'test']) AS b(role)),
held AS (
  SELECT 'r' || s || CASE WHEN fold = s THEN '.test' ELSE '.train' END AS file, user_id, movie_id
  FROM folds, range(1, 6) AS r(s)
  UNION ALL SELECT set || '.' || role, user_id, movie_id FROM holdouts)
SELECT file, count(user_id) AS lines, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM names LEFT JOIN held USING (file) GROUP BY file
"""


def select_model(ratings: DataFrame, model_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the factorization with each of ``SETTINGS`` on the same 80% of the
    ratings, compare the errors on the rest, and save the best model.

    One row per setting. The first of equally good settings is chosen; if no
    held-out rating can be predicted, none is, and nothing is saved.
    """
    halves = cut_lineage(splits.hash_split(ratings.select(*RATING_COLUMNS), [0.8, 0.2], seed, ["train", "test"]))
    train, test = halves.filter("split = 'train'"), halves.filter("split = 'test'")
    models, rows = [], []
    for iterations, reg in SETTINGS if not train.isEmpty() else []:
        models.append(recommend.fit_als(train, recommend.DEFAULT_RANK, iterations, reg, seed))
        rows.append(recommend.prediction_errors(recommend.predict(models[-1], test), train).first())
    scored = [i for i, row in enumerate(rows) if row["test_rows"]]
    best = min(scored, key=lambda i: rows[i]["rmse"], default=None)
    if best is not None:
        models[best].save(model_dir)
    errors = [(r["test_rows"], r["rmse"], r["mean_rmse"]) for r in rows] or [(0, None, None)] * len(SETTINGS)
    return ratings.sparkSession.createDataFrame(
        [(*setting, *error, i == best) for i, (setting, error) in enumerate(zip(SETTINGS, errors, strict=True))],
        "iterations int, regularization double, predicted long, rmse double, mean_rmse double, chosen boolean",
    )


def rating_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of every setting of the factorization; the best model is saved."""
    return select_model(ratings(spark, tables_dir), f"{work_path(spark, 'rating_model')}/best")


def parse_own_ratings(lines: DataFrame, value: str = "value") -> DataFrame:
    """One person's ``user::movie::rating::time::title`` lines to typed ratings.

    Movies whose rating is still ``?`` are left out; any other line must be valid.
    """
    fields = F.split(F.col(value), records.RATING_SEPARATOR, 5)
    rated = lines.filter(F.coalesce(F.trim(F.get(fields, 2)) != "?", F.lit(True)))
    line = F.array_join(F.slice(fields, 1, 4), records.RATING_SEPARATOR)
    return records.parse_ratings(rated.select(line.alias("value"))).select(*RATING_COLUMNS)


def recommend_to_newcomer(ratings: DataFrame, own: DataFrame, user: int = NEWCOMER, n: int = 10) -> DataFrame:
    """Every rated movie with the score that ``user`` would give it.

    The person's ``own`` ratings replace any that ``ratings`` has of that user.
    ``rank`` numbers the ``n`` best movies they have not rated, ties to the
    smaller id; the latest of several own ratings of a movie counts.
    """
    own = own.groupBy("movie_id").agg(F.max_by("rating", F.struct("ts", "rating")).alias("own_rating"))
    others = ratings.filter(F.col("user_id") != user).select("user_id", "movie_id", "rating")
    mine = own.select(F.lit(user).alias("user_id"), "movie_id", F.col("own_rating").alias("rating"))
    model = _fit(cut_lineage(others.unionByName(mine)))
    taste = model.userFactors.filter(F.col("id") == user).first()
    if taste is None:
        raise ValueError("the new user has rated no movie")
    score = sum(F.get("features", i) * F.lit(weight) for i, weight in enumerate(taste["features"]))
    scored = cut_lineage(
        model.itemFactors.select(F.col("id").alias("movie_id"), score.cast("float").alias("score"))
        .join(own, "movie_id", "left")
    )
    order = [F.desc("score"), F.asc("movie_id")]
    best = scored.filter("own_rating IS NULL").orderBy(*order).limit(n)
    ranked = best.select("movie_id", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return scored.join(F.broadcast(ranked), "movie_id", "left").select("movie_id", "own_rating", "score", "rank")


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every movie, the ten movies most alike by who rated them and how."""
    return similar_items.similar_items(similar_items.latest_ratings(ratings(spark, tables_dir)))


SIMILAR_MOVIES_SQL = """
WITH typed AS (""" + PARSE_RATING_LINES_SQL + """),
latest AS (
  SELECT user_id, movie_id, CAST(arg_max(rating, (ts, rating)) AS DOUBLE) AS rating
  FROM typed WHERE valid GROUP BY ALL),
lengths AS (SELECT movie_id, sqrt(sum(rating * rating)) AS length FROM latest GROUP BY 1),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS product, count(*) AS common_users
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (
  SELECT p.movie_id, similar_id, round(product / m.length / s.length, 6) AS similarity, common_users
  FROM pairs p JOIN lengths m ON p.movie_id = m.movie_id JOIN lengths s ON similar_id = s.movie_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank
  FROM scored WHERE similarity > 0)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity, common_users FROM ranked WHERE rank <= 10
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="ALS movie recommender")
    parser.add_argument("ratings")
    parser.add_argument("out_dir")
    parser.add_argument("--rank", type=int, default=recommend.DEFAULT_RANK)
    parser.add_argument("--iterations", type=int, default=recommend.DEFAULT_ITERATIONS)
    parser.add_argument("--reg", type=float, default=recommend.DEFAULT_REGULARIZATION)
    parser.add_argument("--seed", type=int, default=SEED)
    parser.add_argument("--keep-malformed", action="store_true")
    task = parser.add_mutually_exclusive_group()
    task.add_argument("--splits", action="store_true", help="write train and test files instead of recommending")
    task.add_argument("--select", action="store_true", help="compare settings and save the best model instead")
    task.add_argument("--own", metavar="FILE", help="recommend to the person with these ratings of their own instead")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("movie-recommendation").getOrCreate()
    lines = formats.read_lines(spark, args.ratings)
    on_error = records.KEEP if args.keep_malformed else records.FAIL
    if args.splits:
        write_split_files(lines, args.out_dir, on_error).orderBy("file").show()
        return
    if args.select or args.own:
        parsed = records.parse_ratings(lines, on_error=on_error).filter("valid")
        if args.select:
            select_model(parsed, args.out_dir, args.seed).show()
            return
        own = parse_own_ratings(formats.read_lines(spark, args.own))
        recommend_to_newcomer(parsed, own).write.parquet(args.out_dir)
        return
    run_recommender(spark, lines, args.out_dir, args.rank, args.iterations, args.reg,
                    args.seed, on_error).show()


if __name__ == "__main__":
    main()
