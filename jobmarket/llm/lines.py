"""Fuzzy line deduplication: similar lines of a corpus are kept once.

Every line, in lower case and with single spaces, is known by its longest
words, which are mostly its rarest.  Similar lines have most of them in
common, so they meet in a bucket keyed by three of them, also when every fifth
word differs.  Pairs are then checked by edit distance, and of every connected group of
lines only the first occurrence stays.

Each line is first compared with the leader of its bucket alone, which
connects most copies.  Then all pairs of a bucket that are not connected yet
are compared, so every two similar lines that share a bucket end in one group.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.storage import stored
from jobmarket.operators.graph import component_links

# So many of a line's longest words are its marks, and so many of them make a bucket's key.
MARKS, SHARED = 6, 3
# Lines with fewer words are only removed if they are exact copies.
LEAST_WORDS = 5
# Longer lines are compared in parts of about this many characters.
PART = 1000
# Up to this many lines or buckets are sent to every executor; more are shuffled.
FEW = 400_000
NAMES = [f"m{i}" for i in range(MARKS)]
TRIPLES = list(combinations(range(MARKS), SHARED))
# ASCII characters other than letters and digits: words differ in punctuation more often than in letters.
PUNCTUATION = r"[\x00-/:-@\[-`{-\x7F]+"


def lower_lines(text: Column) -> Column:
    """The lines of a text in lower case, with tabs and returns as spaces."""
    plain = F.replace(F.replace(F.lower(text), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    return F.split(plain, "\n")


def line_words(line: Column) -> Column:
    """Words of a line.  In lines of mostly three-byte characters, whose scripts often have no spaces, every
    character is one."""
    spaced = F.when(F.octet_length(line) > 2 * F.length(line), F.regexp_replace(line, r"(\S)", "$1 ")).otherwise(line)
    return F.array_remove(F.split(spaced, " "), "")


def line_marks(line: Column, words: Column, plain: Column) -> Column:
    """The longest distinct words of a line, each as its length (up to 31) above 26 bits of its hash.
    ``plain`` holds the words without punctuation."""
    mark = lambda w: F.least(F.length(w), F.lit(31)) * F.lit(1 << 26) + F.hash(w).bitwiseAND(F.lit((1 << 26) - 1))
    # Scripts without spaces give few such words; their characters serve instead.
    marks = F.transform(F.when((F.size(plain) >= SHARED) & (F.octet_length(line) <= 2 * F.length(line)), plain).otherwise(words), mark)
    return F.slice(F.sort_array(F.array_distinct(marks), asc=False), 1, MARKS)


def _few(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small."""
    return F.broadcast(df) if df.count() <= FEW else df


def similar_lines(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs(line, lead)`` whose edit distance is at most ``1 - similarity`` of the longer one's characters.

    Long lines are cut into equally many parts, and the distances of parts at
    the same place are added up.  The sum is never below the distance of the
    whole lines, and the work grows with their length, not with its square.
    """
    both = pairs.join(texts.select("line", F.col("text").alias("a")), "line").join(
        texts.select(F.col("line").alias("lead"), F.col("text").alias("b")), "lead")
    longer = F.greatest(F.length("a"), F.length("b"))
    both = both.withColumn("allowed", F.floor(longer * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")).withColumn(
        "parts", F.floor(longer / PART).cast("int") + 1)
    cut = lambda c: f"regexp_extract_all({c}, concat('(?s).{{1,', ceil(length({c}) / parts), '}}'), 0)"
    part = f"coalesce(nullif(levenshtein(x, y, {PART // 8}), -1), levenshtein(x, y), length(x), length(y))"
    summed = f"aggregate(zip_with({cut('a')}, {cut('b')}, (x, y) -> {part}), 0L, (sum, edits) -> sum + edits)"
    # The work grows with the edits looked for; most similar lines need few, so these are tried first.
    short = "levenshtein(a, b, int(allowed div 8)) >= 0 or levenshtein(a, b, allowed) >= 0"
    return both.where(f"if(parts = 1, {short}, {summed} <= allowed)").select("line", "lead")


def find_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs(row, text)`` with a letter or digit: ``at, row, pos, line, chars`` and the marks.
    ``at`` numbers all lines in order, ``line`` is a hash of the normal line and ``chars`` its length."""
    lines = docs.select("row", F.posexplode(lower_lines(F.col("text"))).alias("pos", "_line"))
    lines = lines.where(F.col("_line").rlike(r"[\p{L}\p{N}]")).withColumns({
        "_words": line_words(F.col("_line")), "_plain": F.array_remove(F.split("_line", PUNCTUATION), "")})
    marked = lines.withColumn("_marks", F.when(F.size("_words") >= LEAST_WORDS, line_marks(F.col("_line"), F.col("_words"), F.col("_plain"))))
    return marked.select(F.monotonically_increasing_id().alias("at"), "row", "pos", F.xxhash64("_words").alias("line"),
                         F.length("_line").alias("chars"), *[F.get("_marks", F.lit(i)).alias(n) for i, n in enumerate(NAMES)])


def _line_texts(docs: DataFrame, found: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line, text`` of the ``wanted(line, at)``: only documents that have one are split, and once."""
    places = found.select("at", "row", "pos").join(_few(wanted), "at")
    by_row = stored(places.groupBy("row").agg(F.collect_list(F.struct("line", "pos")).alias("_at")), "line-places")
    lines = docs.select("row", "text").join(_few(by_row), "row").select("_at", lower_lines(F.col("text")).alias("_lines"))
    texts = F.transform("_at", lambda a: F.struct(a["line"].alias("line"), F.array_join(line_words(F.get(F.col("_lines"), a["pos"])), " ").alias("text")))
    return lines.select(F.explode(texts).alias("t")).select("t.*")


def _alike_long(a: str, b: str, similarity: float) -> Column:
    """Whether lines of ``a`` and ``b`` characters can be similar: each edit changes the length by one at most."""
    return F.least(a, b) >= F.floor(F.greatest(a, b) * F.lit(similarity))


def leader_pairs(keyed: DataFrame, similarity: float) -> DataFrame:
    """``line, lead`` for each line and the leaders of its buckets.  A bucket is led by a line whose marks most lines have."""
    alike = keyed.select("line", "marks").distinct().groupBy("marks").agg(F.count(F.lit(1)).alias("alike"))
    keyed = keyed.join(alike, "marks").select("bucket", "line", "chars", F.struct("alike", "marks", "line").alias("rank"))
    heads = keyed.groupBy("bucket").agg(F.max_by(F.struct("line", "chars"), "rank").alias("head"))
    led = keyed.join(heads, "bucket").select("line", "chars", F.col("head.line").alias("lead"), F.col("head.chars").alias("lead_chars"))
    return led.where((F.col("line") != F.col("lead")) & _alike_long("chars", "lead_chars", similarity)).select("line", "lead").distinct()


def open_pairs(keyed: DataFrame, tried: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """``line, lead`` for all pairs of a bucket that were not ``tried`` and that ``links`` do not connect, each once."""
    groups = component_links(links.select(F.col("line").alias("src"), F.col("lead").alias("dst"))).withColumnRenamed("id", "line")
    keyed = keyed.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    several = keyed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("last")).where("least < last")
    keyed = stored(keyed.join(several.select("bucket"), "bucket"), "open-buckets")
    a, b = (keyed.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("line", "chars", "marks", "component")]) for side in "ab")
    # Lines that share several buckets are paired in that of their first common marks.
    common = F.array_intersect("marks_a", "marks_b")
    home = F.when(F.size(common) >= SHARED, F.xxhash64(*[F.get(common, F.lit(i)) for i in range(SHARED)])).otherwise(F.xxhash64(F.get(common, F.lit(0))))
    apart = (F.col("line_a") < F.col("line_b")) & (F.col("component_a") != F.col("component_b"))
    met = a.join(b, "bucket").where(apart & _alike_long("chars_a", "chars_b", similarity) & (F.col("bucket") == home))
    tried = tried.select(F.least("line", "lead").alias("line"), F.greatest("line", "lead").alias("lead")).distinct()
    return met.select(F.col("line_a").alias("line"), F.col("line_b").alias("lead")).join(tried, ["line", "lead"], "left_anti")


def shared_buckets(found: DataFrame) -> DataFrame:
    """``line, choice, bucket`` for buckets that hold several different lines.  Most buckets hold one, so
    only these narrow rows are dealt out for all."""
    lines = found.groupBy("line").agg(*[F.max(c).alias(c) for c in NAMES])
    several = [F.when(F.col(NAMES[c[-1]]).isNotNull(), F.xxhash64(*[NAMES[i] for i in c])) for c in TRIPLES]
    # A line of few different words is also listed under each of them.
    single = [F.when(F.col(NAMES[SHARED]).isNull() & F.col(n).isNotNull(), F.xxhash64(n)) for n in NAMES[:SHARED]]
    keyed = lines.select("line", F.posexplode(F.array(*several, *single)).alias("choice", "bucket")).where("bucket is not null")
    bucket = Window.partitionBy("bucket")
    ends = keyed.withColumn("_least", F.min("line").over(bucket)).withColumn("_last", F.max("line").over(bucket))
    return ends.where("_least < _last").drop("_least", "_last")


def line_links(docs: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """``src, dst`` links that connect similar lines."""
    shared = stored(shared_buckets(found), "shared-buckets")
    known = stored(shared.select("line").distinct(), "known-lines")
    marks = F.array_compact(F.array(*[F.max(c) for c in NAMES])).alias("marks")
    lines = stored(found.join(_few(known), "line").groupBy("line").agg(F.min("at").alias("at"), F.max("chars").alias("chars"), marks), "lines")
    texts = stored(_line_texts(docs, found, lines.select("line", "at")), "line-texts")
    keyed = stored(shared.join(_few(lines.drop("at")), "line").drop("choice"), "keyed-lines")
    tried = stored(leader_pairs(keyed, similarity), "leader-pairs")
    led = stored(similar_lines(tried, texts, similarity), "links")
    rest = similar_lines(stored(open_pairs(keyed, tried, led, similarity), "open-pairs"), texts, similarity)
    return led.unionByName(stored(rest, "links")).select(F.col("line").alias("src"), F.col("lead").alias("dst"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs(doc_id, text, ...)`` without lines that an earlier line of the corpus already says.

    One line of a group stays: its first in the order in which the documents
    are stored.  Lines without a letter or digit always stay, and so does
    every document, if only with an empty text.  Rows that repeat an id and
    text are documents like others, so only the first keeps its lines.
    ``dropped_lines`` counts the lines that went; a column of that name is
    replaced.
    """
    columns = [c for c in docs.columns if c != "dropped_lines"]
    # The row's number stays the same however often a later step is repeated.
    kept = {c: "text" if c == "text" else f"_{i}" for i, c in enumerate(columns)}
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), *[F.col(c).alias(k) for c, k in kept.items()]), "rows")
    found = stored(find_lines(rows), "found-lines")
    groups = component_links(line_links(rows, found, similarity)).withColumnRenamed("id", "line")
    grouped = found.select("at", "row", "pos", "line").join(_few(stored(groups, "line-groups")), "line", "left").select(
        "at", "row", "pos", F.coalesce("component", "line").alias("group"))
    grouped = stored(grouped, "grouped-lines")
    first = grouped.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = grouped.join(_few(stored(first, "first-lines")), "group").where("at <> first")
    gone = repeats.groupBy("row").agg(F.collect_set("pos").alias("_gone"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cleaned = rows.join(_few(stored(gone, "gone-lines")), "row", "left")
    return cleaned.select(*[text.alias(c) if c == "text" else F.col(k).alias(c) for c, k in kept.items()],
                          F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("dropped_lines"))
