"""Text annotation: cleaning, sentences, tokens, spelling, vectors, entities.

Offsets are 0-based code-point positions in the cleaned text, ``end``
inclusive.  Every stage is a DataFrame job:

* A document is first cut into sentences. One window over its sentence rows
  gives their offsets and first token numbers; tokens are then located inside
  their own sentence, so a large document spreads over many tasks.
* Spelling candidates come from an equi-join on deletion variants, first with
  one deletion on either side, then, for words still without a correction,
  with two. Only the candidate pairs are compared.
* Word vectors are sparse random projections of context counts, built with
  aggregates only (no model collected to one place).
* Entity tags come from an equi-join of token n-grams with the tokenized name
  list, the longest match at each token, and a left-to-right greedy pass over
  each chain of overlapping matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import collapse_whitespace
from strata.session import cut_lineage

# One piece is the exception 'e-mail' (any case), a run of letters, digits,
# combining marks and apostrophes, any other single non-space code point, or
# a single space (the cleaned text has no other whitespace).
PIECE = r"(?i)e-mail|[\p{L}\p{Nd}\p{M}'’]+|\S| "
# A sentence ends at '.', '!' or '?' followed by a space or the end of text.
SENTENCE_BREAK = r"(?<=[.!?]) "
SENTENCE_MARKS = [".", "!", "?"]
LETTERS_ONLY = r"^\p{L}+$"
VECTOR_SIZE = 100


# --------------------------------------------------------------------------- clean


def clean_documents(docs: DataFrame) -> DataFrame:
    """``path, text`` with whitespace runs collapsed to one space and trimmed."""
    return docs.select("path", collapse_whitespace(F.col("text")).alias("text"))


def by_document(cleaned: DataFrame) -> DataFrame:
    """Cleaned documents hash-partitioned by path, for the per-document windows."""
    return cleaned.repartition("path")


# --------------------------------------------------------------------------- sentences


def split_sentences(cleaned: DataFrame) -> DataFrame:
    """``path, sentence, begin, end, text`` of every sentence."""
    pieces = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("text"), SENTENCE_BREAK)
    )
    sentences = cleaned.select("path", F.posexplode(pieces).alias("sentence", "stext"))
    before = Window.partitionBy("path").orderBy("sentence").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("stext") + 1).over(before), F.lit(0))
    return sentences.select(
        "path",
        F.col("sentence").cast("int").alias("sentence"),
        begin.cast("int").alias("begin"),
        (begin + F.length("stext") - 1).cast("int").alias("end"),
        F.col("stext").alias("text"),
    )


# --------------------------------------------------------------------------- tokens


def tokenize(cleaned: DataFrame) -> DataFrame:
    """``path, sentence, token, begin, end, result`` of every token.

    ``token`` numbers the tokens of a document. A sentence is cut into pieces
    covering it exactly; running sums over them give offsets and numbers,
    counted on from where the sentence starts in the document. The result is
    partitioned by path and sentence.
    """
    parts = F.when(F.col("text") != "", F.split(F.col("text"), SENTENCE_BREAK))
    sentences = cleaned.select("path", F.posexplode(parts).alias("sentence", "stext")).select(
        "path", "sentence", F.length("stext").alias("size"),
        F.regexp_extract_all(F.col("stext"), F.lit(PIECE), 0).alias("pieces"),
    )
    earlier = Window.partitionBy("path").orderBy("sentence").rowsBetween(Window.unboundedPreceding, -1)
    started = sentences.select(
        "path", "sentence", "pieces",
        F.coalesce(F.sum(F.col("size") + 1).over(earlier), F.lit(0)).alias("start"),
        F.coalesce(F.sum(F.size(F.array_remove("pieces", " "))).over(earlier), F.lit(0)).alias("first"),
    )
    pieces = started.repartition("path", "sentence").select(
        "path", "sentence", "start", "first", F.posexplode("pieces").alias("pos", "piece")
    )
    upto = Window.partitionBy("path", "sentence").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    located = pieces.select(
        "path", "sentence", "piece",
        (F.col("start") + F.sum(F.length("piece")).over(upto)).alias("stop"),
        (F.col("first") + F.sum((F.col("piece") != " ").cast("int")).over(upto) - 1).alias("token"),
    )
    return located.filter(F.col("piece") != " ").select(
        "path",
        "sentence",
        F.col("token").cast("int").alias("token"),
        (F.col("stop") - F.length("piece")).cast("int").alias("begin"),
        (F.col("stop") - 1).cast("int").alias("end"),
        F.col("piece").alias("result"),
    )


def phrase_tokens(phrase: Column) -> Column:
    """Tokens of a phrase, cut the same way as document text."""
    pieces = F.regexp_extract_all(collapse_whitespace(phrase), F.lit(PIECE), 0)
    return F.filter(pieces, lambda p: p != " ")


# --------------------------------------------------------------------------- spelling


def _deletions(word: Column, most: int) -> Column:
    """The word and every string made from it by deleting up to ``most`` (1 or 2) characters."""
    n = F.length(word)
    idx = F.sequence(F.lit(1), n)
    one = F.lit(1)
    found = [F.array(word), F.transform(idx, lambda i: F.concat(_substr(word, one, i - 1), _substr(word, i + 1, n - i)))]
    if most == 2:
        found.append(F.flatten(F.transform(idx, lambda i: F.transform(
            F.filter(idx, lambda j: j > i),
            lambda j: F.concat(
                _substr(word, one, i - 1), _substr(word, i + 1, j - i - 1), _substr(word, j + 1, n - j)
            ),
        ))))
    return F.array_distinct(F.concat(*found))


def _substr(word: Column, start: Column, length: Column) -> Column:
    """``length`` characters of ``word`` from 1-based ``start``; empty when none."""
    return F.when(length <= 0, F.lit("")).otherwise(word.substr(start, length))


def _swaps(word: Column) -> Column:
    """Every string made from the word by swapping two adjacent characters."""
    n = F.length(word)
    swapped = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.concat(
        _substr(word, F.lit(1), i - 1), word.substr(i + 1, F.lit(1)), word.substr(i, F.lit(1)),
        _substr(word, i + 2, n - i - 1),
    ))
    return F.when(n > 1, swapped).otherwise(F.array().cast("array<string>"))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether ``edits`` (1 or 2) insertions, deletions, substitutions or swaps of
    adjacent characters turn ``a`` into ``b``.

    ``levenshtein`` counts a swap as two edits. Pairs that need a swap are found
    by making it: on one side, with at most one more edit, or on both.
    """
    plain = F.levenshtein(a, b)
    if edits == 1:
        return (plain <= 1) | ((plain == 2) & F.array_contains(_swaps(a), b))
    one_swap = F.exists(_swaps(a), lambda s: F.levenshtein(s, b) <= 1) | F.exists(
        _swaps(b), lambda s: F.levenshtein(s, a) <= 1
    )
    return (plain <= 2) | ((plain <= 4) & (one_swap | F.arrays_overlap(_swaps(a), _swaps(b))))


def _nearest(forms: DataFrame, words: DataFrame, edits: int) -> DataFrame:
    """``lower, correction, distance``: the most frequent of ``words`` within
    ``edits`` of each form, for forms that have one."""
    form_keys = forms.select("lower", F.explode(_deletions(F.col("lower"), edits)).alias("key"))
    word_keys = words.select("word", "freq", F.explode(_deletions(F.col("word"), edits)).alias("key"))
    pairs = (
        form_keys.join(word_keys, "key")
        .filter(F.abs(F.length("lower") - F.length("word")) <= edits)
        .select("lower", "word", "freq")
        .distinct()
    )
    best = pairs.filter(within_edits(F.col("lower"), F.col("word"), edits)).groupBy("lower").agg(
        F.min(F.struct((-F.col("freq")).alias("neg_freq"), "word")).alias("best")
    )
    return best.select("lower", F.col("best.word").alias("correction"), F.lit(edits).alias("distance"))


def spelling_dictionary(tokens: DataFrame, min_count: int = 5) -> DataFrame:
    """Lower-cased letter-only tokens seen at least ``min_count`` times: ``word, freq``."""
    letters = tokens.filter(F.col("result").rlike(LETTERS_ONLY))
    return (
        letters.groupBy(F.lower("result").alias("word"))
        .agg(F.count(F.lit(1)).alias("freq"))
        .filter(F.col("freq") >= min_count)
    )


def correct_spelling(tokens: DataFrame, dictionary: DataFrame, min_length: int = 4) -> DataFrame:
    """``token, correction, distance`` for every distinct unknown token.

    Unknown: letter-only, at least ``min_length`` letters, lower-case form not
    in the dictionary.  The correction is the most frequent dictionary word at
    distance 1 (ties to the smaller word), else at distance 2, else null.
    """
    dictionary = cut_lineage(dictionary)
    known = dictionary.select(F.col("word").alias("lower"))
    letter_tokens = (
        tokens.filter(F.col("result").rlike(LETTERS_ONLY) & (F.length("result") >= min_length))
        .select(F.col("result").alias("token"))
        .distinct()
        .withColumn("lower", F.lower("token"))
    )
    unknown = cut_lineage(letter_tokens.join(known, "lower", "left_anti"))
    forms = unknown.select("lower").distinct()
    # Candidates differ in length by at most two, so a form longer than every
    # dictionary word plus two (or a word longer than every form plus two) has
    # no candidate; skipping their deletion variants changes no answer.
    form_longest = forms.agg(F.max(F.length("lower"))).first()[0] or 0
    word_longest = dictionary.agg(F.max(F.length("word"))).first()[0] or 0
    forms = forms.filter(F.length("lower") <= word_longest + 2)
    words = dictionary.filter(F.length("word") <= form_longest + 2)
    near = cut_lineage(_nearest(forms, words, 1))
    far = _nearest(forms.join(near, "lower", "left_anti"), words, 2)
    return unknown.join(near.unionByName(far), "lower", "left").select("token", "correction", "distance")


def apply_corrections(tokens: DataFrame, corrections: DataFrame) -> DataFrame:
    """Tokens with ``corrected`` text (the correction where one exists)."""
    fixes = corrections.filter(F.col("correction").isNotNull()).select(
        F.col("token").alias("result"), "correction"
    )
    return tokens.join(fixes, "result", "left").withColumn(
        "corrected", F.coalesce(F.col("correction"), F.col("result"))
    ).drop("correction")


def fit_word_vectors(corrected: DataFrame, window: int = 2, nonzeros: int = 4, seed: int = 11) -> DataFrame:
    """``word, vector`` (``VECTOR_SIZE`` floats, unit length) for every word with a context.

    A word's vector is its context-count profile (words up to ``window``
    tokens away in the same sentence) under a sparse random projection: each
    context occurrence adds one to ``nonzeros`` hashed dimensions with hashed
    signs.  Pairs of word and context are counted first, so each distinct pair
    is hashed once.  All sums have a map-side partial step: the vocabulary is
    never gathered in one place, and no group exceeds ``VECTOR_SIZE`` rows.
    """
    order = Window.partitionBy("path", "sentence").orderBy("token")
    near = [shift("corrected", d).over(order) for d in range(1, window + 1) for shift in (F.lead, F.lag)]
    around = corrected.select(F.col("corrected").alias("word"), F.array(*near).alias("near"))
    pairs = (
        around.select("word", F.explode("near").alias("context"))
        .filter(F.col("context").isNotNull())
        .groupBy("word", "context").agg(F.count(F.lit(1)).alias("often"))
    )
    hashed = [
        F.struct(
            F.pmod(F.xxhash64(F.lit(seed), F.col("context"), F.lit(i)), F.lit(VECTOR_SIZE))
            .cast("int").alias("dim"),
            (F.lit(1) - F.pmod(F.xxhash64(F.lit(seed + 1), F.col("context"), F.lit(i)), F.lit(2)) * 2)
            .cast("double").alias("sign"),
        )
        for i in range(nonzeros)
    ]
    spread = pairs.select("word", "often", F.explode(F.array(*hashed)).alias("p")).select(
        "word", "p.dim", (F.col("p.sign") * F.col("often")).alias("value")
    )
    per_dim = spread.groupBy("word", "dim").agg(F.sum("value").alias("value"))
    profile = per_dim.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("dim", "value"))).alias("m"),
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
    )
    scale = F.when(F.col("norm") > 0, F.lit(1.0) / F.col("norm")).otherwise(F.lit(0.0))
    return profile.select(
        "word",
        F.transform(
            F.sequence(F.lit(0), F.lit(VECTOR_SIZE - 1)),
            lambda j: (F.coalesce(F.try_element_at("m", j), F.lit(0.0)) * scale).cast("float"),
        ).alias("vector"),
    )


def embed_tokens(corrected: DataFrame, vectors: DataFrame) -> DataFrame:
    """Corrected tokens with a ``VECTOR_SIZE``-dimensional ``embedding`` (zeros when unknown)."""
    table = vectors.select(F.col("word").alias("corrected"), F.col("vector").alias("embedding"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), VECTOR_SIZE)
    return corrected.join(table, "corrected", "left").withColumn(
        "embedding", F.coalesce(F.col("embedding"), zeros)
    )


# --------------------------------------------------------------------------- entities


def name_table(names: DataFrame) -> DataFrame:
    """``key, size, label``: tokenized phrases joined by U+0001, one label per key."""
    tokens = names.select(phrase_tokens(F.col("phrase")).alias("t"), "label")
    return (
        tokens.filter(F.size("t") > 0)
        .groupBy(F.array_join("t", "\u0001").alias("key"), F.size("t").alias("size"))
        .agg(F.min("label").alias("label"))
    )


def _candidates(tokens: DataFrame, names: DataFrame, longest: int) -> DataFrame:
    """Longest name match starting at each token: ``path, sentence, token, size,
    label, begin, end, result``."""
    order = Window.partitionBy("path", "sentence").orderBy("token")
    cols = ["result", "begin", "end"]
    ahead = tokens.select(
        "path", "sentence", "token", "begin", "end", "result",
        *[F.lead(c, j).over(order).alias(f"{c}_{j}") for j in range(1, longest) for c in cols],
    )

    def gap(prev_end: Column, next_begin: Column) -> Column:
        return F.when(next_begin > prev_end + 1, F.lit(" ")).otherwise(F.lit(""))

    grams = []
    for n in range(1, longest + 1):
        parts = [F.col("result")] + [F.col(f"result_{j}") for j in range(1, n)]
        ends = [F.col("end")] + [F.col(f"end_{j}") for j in range(1, n)]
        begins = [F.col("begin")] + [F.col(f"begin_{j}") for j in range(1, n)]
        text = parts[0]
        for j in range(1, n):
            text = F.concat(text, gap(ends[j - 1], begins[j]), parts[j])
        grams.append(F.when(parts[-1].isNotNull(), F.struct(
            F.lit(n).alias("size"), F.concat_ws("\u0001", *parts).alias("key"),
            ends[-1].alias("last_end"), text.alias("text"),
        )))
    exploded = ahead.select(
        "path", "sentence", "token", "begin",
        F.explode(F.filter(F.array(*grams), lambda g: g.isNotNull())).alias("g"),
    ).select("path", "sentence", "token", "begin", "g.*")
    matched = exploded.join(names, ["key", "size"])
    return matched.groupBy("path", "sentence", "token").agg(
        F.max(F.struct("size", "label", "begin", "last_end", "text")).alias("m")
    ).select(
        "path", "sentence", "token",
        F.col("m.size").alias("size"), F.col("m.label").alias("label"),
        F.col("m.begin").alias("begin"), F.col("m.last_end").alias("end"),
        F.col("m.text").alias("result"),
    )


def _greedy(candidates: DataFrame) -> DataFrame:
    """Left-to-right, non-overlapping choice among each sentence's matches.

    Matches are first cut into clusters: a match that starts at or after the
    end of every earlier match of its sentence opens a new cluster, and the
    greedy choice in one cluster cannot affect another.  Only a cluster (a
    chain of overlapping matches, a few tokens long) is folded in one row.
    """
    sentence = Window.partitionBy("path", "sentence").orderBy("token")
    reach = F.max(F.col("token") + F.col("size")).over(
        sentence.rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = candidates.withColumn("_opens", F.coalesce(F.col("token") >= reach, F.lit(True)).cast("int"))
    clustered = opens.withColumn(
        "_cluster", F.sum("_opens").over(sentence.rowsBetween(Window.unboundedPreceding, 0))
    )
    match = F.struct("token", "size", "label", "begin", "end", "result")
    per_cluster = clustered.groupBy("path", "sentence", "_cluster").agg(
        F.array_sort(F.collect_list(match)).alias("c")
    )
    kept_type = per_cluster.schema["c"].dataType
    start = F.struct(F.lit(-1).alias("free"), F.array().cast(kept_type).alias("kept"))
    chosen = F.aggregate(
        "c", start,
        lambda acc, m: F.when(
            m["token"] >= acc["free"],
            F.struct((m["token"] + m["size"]).alias("free"),
                     F.concat(acc["kept"], F.array(m)).alias("kept")),
        ).otherwise(acc),
    )
    return per_cluster.select("path", "sentence", F.explode(chosen["kept"]).alias("m")).select(
        "path", "sentence", "m.*"
    )


def entity_matches(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """Chosen name matches: ``path, sentence, token, size, label, begin, end, result``."""
    table = name_table(names)
    stats = table.agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("longest")).first()
    if not stats["n"]:
        return tokens.limit(0).select(
            "path", "sentence", "token", F.lit(0).alias("size"), F.lit("").alias("label"),
            "begin", "end", "result",
        )
    return _greedy(_candidates(tokens, table, int(stats["longest"])))


def tag_tokens(tokens: DataFrame, matches: DataFrame) -> DataFrame:
    """IOB ``tag`` for every token: B-/I- plus label inside a match, else O."""
    covered = matches.select(
        "path", "label", F.posexplode(F.sequence(F.col("token"), F.col("token") + F.col("size") - 1))
        .alias("i", "token")
    ).select(
        "path", "token",
        F.concat(F.when(F.col("i") == 0, F.lit("B-")).otherwise(F.lit("I-")), F.col("label")).alias("tag"),
    )
    return tokens.join(covered, ["path", "token"], "left").select(
        "path", "token", "result", F.coalesce(F.col("tag"), F.lit("O")).alias("tag"),
        "sentence", "begin", "end",
    )


def chunks(matches: DataFrame) -> DataFrame:
    """``path, chunk, sentence, begin, end, label, result`` with chunks numbered
    per document in order."""
    order = Window.partitionBy("path").orderBy("begin")
    return matches.select(
        "path",
        (F.row_number().over(order) - 1).cast("int").alias("chunk"),
        F.col("sentence").cast("int").alias("sentence"),
        F.col("begin").cast("int").alias("begin"),
        F.col("end").cast("int").alias("end"),
        "label", "result",
    )


# --------------------------------------------------------------------------- nested output


def nested_sentences(corrected: DataFrame, tagged: DataFrame) -> DataFrame:
    """One row per sentence with its token annotations as an ordered array of
    structs: ``begin, end, result`` and a ``metadata`` map (sentence, corrected, tag).

    Vectors stay in the flat token table, so a row is about as large as its sentence.
    """
    joined = corrected.join(tagged.select("path", "token", "tag"), ["path", "token"])
    annotation = F.struct(
        "token", "begin", "end", "result",
        F.create_map(
            F.lit("sentence"), F.col("sentence").cast("string"),
            F.lit("corrected"), F.col("corrected"),
            F.lit("tag"), F.col("tag"),
        ).alias("metadata"),
    )

    def by_token(a: Column, b: Column) -> Column:
        return F.when(a["token"] < b["token"], -1).when(a["token"] > b["token"], 1).otherwise(0)

    return joined.groupBy("path", "sentence").agg(F.array_sort(F.collect_list(annotation), by_token).alias("tokens"))
