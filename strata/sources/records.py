"""Parsers that type raw text records: order items, ratings, students, tweets.

Each parser is a column-expression projection, so it fuses with the scan in
one code-generated stage.  Malformed records fail the job by default (the
first bad record raises); ``on_error="keep"`` keeps them with null fields and
a ``valid`` flag instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import parse_tweet_date

FAIL = "fail"
KEEP = "keep"


def _guard(valid: Column, value: Column, what: str, on_error: str) -> Column:
    """``valid`` itself, or an error raised for the first invalid record.

    In fail mode the parsers also filter on this column, so that column
    pruning cannot drop the check when a caller reads only some fields.
    """
    if on_error == KEEP:
        return valid
    if on_error != FAIL:
        raise ValueError(f"on_error must be '{FAIL}' or '{KEEP}', not {on_error!r}")
    message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(value, F.lit("<null>")))
    return F.when(valid, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


#: Digits with an optional sign, point and exponent; casts alone would also take '4f' and 'NaN'.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column, kind: str) -> Column:
    """A text as a number of the given type, null unless it is written as one."""
    return F.when(text.rlike(NUMBER), text.try_cast(kind))


# --------------------------------------------------------------------------- ratings

RATING_SEPARATOR = "::"


def parse_ratings(lines: DataFrame, value: str = "value", on_error: str = FAIL) -> DataFrame:
    """``user::movie::rating::epoch_seconds`` lines to typed ratings.

    A line is valid with exactly four fields, integer user and movie, a
    numeric rating and an integer time.  Output: ``value, user_id, movie_id,
    rating, ts, valid``; invalid lines carry nulls.
    """
    fields = F.split(F.col(value), RATING_SEPARATOR, -1)
    user = F.get(fields, 0).try_cast("int")
    movie = F.get(fields, 1).try_cast("int")
    rating = number(F.get(fields, 2), "float")
    ts = F.get(fields, 3).try_cast("long")
    valid = (
        (F.size(fields) == 4)
        & user.isNotNull() & movie.isNotNull() & rating.isNotNull() & ts.isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    guarded = _guard(valid, F.col(value), "rating line", on_error)
    typed = lines.select(F.col(value).alias("value"), user.alias("u"), movie.alias("m"),
                         rating.alias("r"), ts.alias("t"), guarded.alias("valid"))
    if on_error == FAIL:
        typed = typed.filter("valid")
    return typed.select(
        "value",
        F.when(F.col("valid"), F.col("u")).alias("user_id"),
        F.when(F.col("valid"), F.col("m")).alias("movie_id"),
        F.when(F.col("valid"), F.col("r")).alias("rating"),
        F.when(F.col("valid"), F.col("t")).alias("ts"),
        "valid",
    )


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Typed ``user_id, movie_id, rating, ts`` of the valid lines only."""
    return (
        parse_ratings(lines, on_error=KEEP)
        .filter("valid")
        .select("user_id", "movie_id", "rating", "ts")
    )


def rating_line() -> Column:
    """The ``user::movie::rating::ts`` line of a typed rating row."""
    rating = F.regexp_replace(F.col("rating").cast("string"), r"\.0$", "")
    return F.concat_ws(RATING_SEPARATOR, F.col("user_id").cast("string"),
                       F.col("movie_id").cast("string"), rating, F.col("ts").cast("string"))


def format_rating_lines(ratings: DataFrame) -> DataFrame:
    """Typed ratings back to ``user::movie::rating::ts`` lines (``value``)."""
    return ratings.select(rating_line().alias("value"))


# --------------------------------------------------------------------------- order items

ORDER_ITEM_FIELDS = ["order_item_id", "order_id", "product_id", "quantity", "total_price", "unit_price"]


def parse_order_items(lines: DataFrame, value: str = "value", on_error: str = FAIL) -> DataFrame:
    """Six comma fields to ``order_id, product_id, quantity, total_price``.

    Fields 1 to 4 (zero-based) are read by position; the item id and unit
    price are ignored as in the export.  Money becomes ``decimal(18,2)``.  An
    empty quantity or total is a null value; a line with another field count,
    a missing id or a non-numeric field is malformed.  With ``on_error="keep"``
    every line stays, with its text as ``line`` and the flag ``valid``.
    """
    fields = F.split(F.col(value), ",", -1)

    def optional(i: int, kind: str):
        raw = F.trim(F.get(fields, i))
        typed = raw.try_cast(kind)
        return typed, (raw == "") | typed.isNotNull()

    order_id = F.get(fields, 1).try_cast("long")
    product_id = F.get(fields, 2).try_cast("long")
    quantity, quantity_ok = optional(3, "int")
    total, total_ok = optional(4, "decimal(18,2)")
    valid = F.coalesce(
        (F.size(fields) == 6) & order_id.isNotNull() & product_id.isNotNull() & quantity_ok & total_ok,
        F.lit(False),
    )
    out = lines.select(
        order_id.alias("order_id"), product_id.alias("product_id"), quantity.alias("quantity"),
        total.alias("total_price"), F.col(value).alias("line"),
        _guard(valid, F.col(value), "order item line", on_error).alias("valid"),
    )
    return out if on_error == KEEP else out.filter("valid").drop("valid", "line")


def format_order_items(items: DataFrame) -> DataFrame:
    """Item rows back to six-field comma lines."""
    return items.select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ORDER_ITEM_FIELDS])
        .alias("value")
    )


# --------------------------------------------------------------------------- students


def parse_students(rows: DataFrame) -> DataFrame:
    """Type the raw student CSV fields.

    ``id`` int (null unless an integer), names unchanged, ``birth_date`` from
    ``d/M/yyyy`` (null when empty or not a real date), ``course_ids`` from
    ``[101,102]`` or a bare ``103`` (spaces ignored, ``[]`` empty), ``gpa``
    double (null when empty).
    """
    inner = F.regexp_replace(F.col("CourseIDs"), r"^\s*\[|\]\s*$", "")
    compact = F.regexp_replace(inner, r"\s", "")
    courses = F.when(compact == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(compact, ","), lambda c: c.try_cast("int"))
    )
    return rows.select(
        F.trim(F.col("ID")).try_cast("int").alias("id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.try_to_date(F.trim(F.col("DateOfBirth")), "d/M/yyyy").alias("birth_date"),
        courses.alias("course_ids"),
        number(F.col("GPA"), "double").alias("gpa"),
    )


STUDENT_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["ID", "FirstName", "LastName", "DateOfBirth", "CourseIDs", "GPA"]]
)


# --------------------------------------------------------------------------- tweets

TWEET_ARCHIVE_FIELDS = ["target", "id", "date", "flag", "user", "text"]


def parse_tweet_archive(lines: DataFrame, value: str = "value", naive: bool = False) -> DataFrame:
    """Archive CSV lines to ``id, date, user, text`` strings.

    Fields are quote-aware, so commas and doubled quotes inside the text stay
    part of it.  ``naive=True`` instead cuts at every comma and strips quotes,
    as a plain split would.
    """
    if naive:
        parts = F.split(F.col(value), ",", -1)

        def field(i):
            return F.regexp_replace(F.get(parts, i), r'^"+|"+$', "")

        return lines.select(field(1).alias("id"), field(2).alias("date"),
                            field(4).alias("user"), field(5).alias("text"))
    schema = ", ".join(f"{c} string" for c in TWEET_ARCHIVE_FIELDS)
    # Archive fields are never null: an empty quoted field is the empty string.
    options = {"quote": '"', "escape": '"', "nullValue": "\u0000"}
    parsed = F.from_csv(F.col(value), schema, options)
    return lines.select(parsed.alias("r")).select("r.id", "r.date", "r.user", "r.text")


POST_FIELDS = ["id", "created_at", "text"]


def parse_post_lines(lines: DataFrame, value: str = "value", naive: bool = False) -> DataFrame:
    """Post CSV lines ``id,created_at,text`` to string fields.

    Quote-aware by default, so a text with commas stays whole; ``naive=True``
    cuts at every comma and keeps the third piece, as a plain split would.
    """
    if naive:
        parts = F.split(F.col(value), ",", -1)
        return lines.select(F.get(parts, 0).alias("id"), F.get(parts, 1).alias("created_at"),
                            F.get(parts, 2).alias("text"))
    schema = ", ".join(f"{c} string" for c in POST_FIELDS)
    parsed = F.from_csv(F.col(value), schema, {"quote": '"', "escape": '"'})
    return lines.select(parsed.alias("r")).select("r.*")


def decode_tweets(messages: DataFrame) -> DataFrame:
    """Tweet messages (``value`` UTF-8 JSON bytes) to typed tweets.

    Keeps ``partition`` and ``offset``; ``id`` long, ``user`` and ``text``
    strings, ``retweets`` int, each null when missing or of the wrong form;
    ``date`` a UTC instant (PDT = UTC-7, PST = UTC-8), null when unparseable.
    Numbers may come as JSON strings, but a number or truth value is no text.
    A value that is not exactly one JSON object, or that names a field twice,
    decodes to nulls throughout.
    """
    # As the only element of an array, the value must be complete and alone.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")))
    alone = F.try_variant_get("json", "$[1]", "variant").isNull()

    def field(name: str) -> Column:
        return F.when(alone, F.try_variant_get("json", f"$[0].{name}", "string"))

    def text(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("json", f"$[0].{name}", "variant"))
        return F.when(kind == "STRING", field(name))

    return messages.select("partition", "offset", whole.alias("json")).select(
        "partition",
        "offset",
        number(field("id"), "long").alias("id"),
        text("user").alias("user"),
        text("text").alias("text"),
        number(field("retweets"), "int").alias("retweets"),
        parse_tweet_date(text("date")).alias("date"),
    )
