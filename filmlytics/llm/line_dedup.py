"""Lines that repeat across documents, exactly or with a few edits, keeping the first.

Two lines at most one edit apart, cut in two at the same place, agree in one
part.  So every line is indexed by its head and its tail, once as the longer
and once as the shorter of a pair, and lines that share neither with another
are settled by one grouped count.  The rest are compared: where an index entry
has two lines, by a banded bit-parallel edit distance; where it has more, by
cutting the part that may differ into eighths, again and again, until two
lines are left or only one place for the edit.  Lines that agree in all but
one place are one edit apart, so they link to one of them and never in pairs.

Long lines are also close if few of their words differ, one in every
``WORDS_PER_EDIT``.  An edit of a word changes at most ``RUN`` runs of ``RUN``
words, so of the runs of a line in a fixed order, the first
``RUN * edits + 1`` always hold one that a close line has among its own.
Runs of long words come first, as few other lines have them.
Lines that share a run are compared with a single line of their length first.
Before any text is read, a parity of the words rules out most pairs.
Those not linked by then are compared in pairs; if many lines share the run,
they are looked up by the rarest of their runs for that.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import connected_components, shuffles_released, stored, table, texts
from filmlytics.session import scratch_tables

#: Shorter lines are copies only if they are equal: one edit can turn them into something else.
LEAST_CHARS = 20
#: Values that the filter on candidate lines can take; it is sent to every task.
FILTER_VALUES = 1 << 18
PARTS = 8
#: Words of a line for each word in which a close line may differ; shorter lines may differ in one character only.
WORDS_PER_EDIT = 16
#: Neighbouring words that are looked up together.
RUN = 3
#: Characters up to which a longer word moves its runs forward; ``RUN`` times as many must stay below 128.
LONG_WORD = 40
#: Lines around a run up to which all of them are compared; those around a more common one are looked up by rarer runs.
CROWD = 64
#: Turns in which index entries are counted.
SLICES = 4

#: Writes rows to a table that lasts as long as the search for close lines.
Kept = Callable[[DataFrame], DataFrame]


def within_edits(x: Column, y: Column, most: int = 1) -> Column:
    """Whether two non-empty arrays of characters are at most ``most`` edits apart.

    Walks down the diagonals of the edit matrix that can matter.  Bit ``d`` of
    number ``e`` says whether diagonal ``d - most`` is reached with ``e`` edits,
    so that one step moves all diagonals at once.
    """
    names, band = [f"e{e}" for e in range(most + 1)], (1 << (2 * most + 1)) - 1

    def step(state: Column, i: Column) -> Column:
        same = lambda d: F.when(F.get(x, i) == F.get(y, i + d), 1 << (most + d)).otherwise(0)
        equal = reduce(Column.bitwiseOR, map(same, range(-most, most + 1)))
        out: list[Column] = []
        for e, name in enumerate(names):
            reached = state[name].bitwiseAND(equal)
            if e:
                before = state[names[e - 1]]
                reached = reached.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(out[-1], 1))
            out.append(reached.bitwiseAND(F.lit(band)))
        return F.struct(*[c.alias(n) for c, n in zip(out, names)])

    start = F.struct(*[F.lit(((1 << (e + 1)) - 1) << most).bitwiseAND(F.lit(band)).alias(name) for e, name in enumerate(names)])
    end = F.size(y) - F.size(x) + most
    reached = F.aggregate(F.sequence(F.lit(0), F.size(x) - 1), start, step, lambda s: s[names[-1]])
    return (F.abs(F.size(y) - F.size(x)) <= most) & (F.call_function("shiftright", reached, end).bitwiseAND(F.lit(1)) == 1)


def line_key(line: Column, size: Column, low: Column, high: Column) -> Column:
    """What lines share if they become equal, ``size`` long, by cutting one character at a place from ``low`` to ``high``."""
    return F.xxhash64(size, low, high, F.substring(line, F.lit(1), low), F.right(line, size - high))


def body(text: Column) -> Column:
    """Tells texts apart that share a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("body")


def occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id, body, at, line, name``: every line that is not blank, with its number and hashes that name it and its text."""
    lines = texts(docs).select("doc_id", body(F.col("text")), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.trim("line", F.lit(" \t\r\v\f")) != "").withColumn("name", F.xxhash64("line"))


def lines_named(docs: DataFrame, names: DataFrame) -> DataFrame:
    """``name, line`` of the occurrences whose ``name`` is among ``names``; only lines that pass a filter of bounded size are moved."""
    slot = F.pmod("name", F.lit(FILTER_VALUES)).alias("slot")
    found = occurrences(docs).select("name", "line", slot).join(F.broadcast(names.select(slot).distinct()), "slot", "left_semi")
    return found.join(names, "name", "left_semi").select("name", "line")


def in_slices(index: DataFrame, key: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``find`` over the rows of ``index`` in ``SLICES`` turns, split by ``key``, so that no shuffle moves all of them at once."""
    turn = F.pmod(F.shiftright(key, 32), F.lit(SLICES))
    return reduce(DataFrame.union, [find(index.where(turn == i)) for i in range(SLICES)])


def close_lines(docs: DataFrame, lines: DataFrame, kept: Kept) -> DataFrame:
    """Links ``a, b`` that connect all lines one edit apart; ``lines`` has ``name`` and its index ``keys``."""

    def met(index: DataFrame) -> DataFrame:
        """The names that share a key with another."""
        shared = index.groupBy("key").agg(F.count("*").alias("n"), F.min("name").alias("a"), F.max("name").alias("b"))
        shared = kept(shared.where("n > 1"))
        two, crowded = shared.where("n = 2"), shared.where("n > 2").select("key")
        slot = F.pmod("key", F.lit(FILTER_VALUES)).alias("slot")
        some = index.withColumn("slot", slot).join(F.broadcast(crowded.select(slot).distinct()), "slot", "left_semi")
        crowd = some.join(crowded, "key", "left_semi").select("name")
        return kept(two.select(F.col("a").alias("name")).union(two.select("b")).union(crowd).distinct())

    names = kept(in_slices(lines.select("name", F.explode("keys").alias("key")), "key", met).distinct())
    held = kept(lines_named(docs, names).groupBy("name").agg(F.min("line").alias("line")))

    sizes = F.array(F.length("line"), F.length("line") - 1)
    rest = held.select("name", F.explode(sizes).alias("size")).withColumns({"low": F.lit(0), "high": F.col("size")})
    links, pairs = [], []
    while not rest.isEmpty():
        width = F.ceil((F.col("high") - F.col("low") + 1) / PARTS).cast("int")
        cut = F.transform(F.sequence("low", "high", width), lambda p: F.struct(p.alias("low"), F.least(p + width - 1, "high").alias("high")))
        parts = rest.join(held, "name").select("name", "line", "size", F.explode(cut).alias("part")).select("name", "line", "size", "part.*")
        parts = kept(parts.select("name", "size", "low", "high", line_key(*map(F.col, ("line", "size", "low", "high"))).alias("key")))
        groups = kept(
            parts.groupBy("key").agg(
                F.count("*").alias("n"), F.min("name").alias("a"), F.max("name").alias("b"), F.min(F.col("low") == F.col("high")).alias("one_place")
            ).where("n > 1")
        )
        links.append(groups.where("one_place").select("a", "b"))
        pairs.append(groups.where("n = 2 and not one_place").select("a", "b"))
        rest = kept(parts.join(groups.where("n > 2").select("key", "a", "one_place"), "key"))
        links.append(rest.where("one_place").select("a", F.col("name").alias("b")))
        rest = rest.where("not one_place").select("name", "size", "low", "high")
    if not pairs:
        return names.select(F.col("name").alias("a"), F.col("name").alias("b")).limit(0)
    chars = held.select("name", F.split("line", "").alias("chars"))
    compared = (
        reduce(DataFrame.union, pairs)
        .distinct()
        .join(chars.select(F.col("name").alias("a"), F.col("chars").alias("x")), "a")
        .join(chars.select(F.col("name").alias("b"), F.col("chars").alias("y")), "b")
    )
    return reduce(DataFrame.union, links).union(compared.where(within_edits(F.col("x"), F.col("y"))).select("a", "b"))


def word_edits(n_words: Column) -> Column:
    """The words in which lines may differ, by the length of the shorter one."""
    return F.floor(n_words / WORDS_PER_EDIT).cast("int")


def with_runs(lines: DataFrame) -> DataFrame:
    """``lines`` with ``n_words`` and, null for short lines, ``runs`` of words by which a line is found, and ``mark``.

    Runs are in order of their numbers, whose highest byte falls with the characters in the run; the others are a hash.
    Bit ``b`` of ``mark`` tells if an odd number of words hash to ``b``, so an edit of a word changes two bits at most.
    """
    # a number has the characters of a word, negated, in its highest byte and a hash of the word in the others
    chars = lambda word: F.shiftleft(F.least(F.length(word), F.lit(LONG_WORD)).cast("long"), 56)
    number = lambda word: F.shiftrightunsigned(F.xxhash64(word), 8) - chars(word)
    split = lines.withColumn("_words", F.transform(F.split("line", " "), number)).withColumn("n_words", F.size("_words"))

    def run(word: Column, i: Column) -> Column:
        words = [word, *[F.get("_words", i + k) for k in range(1, RUN)]]
        return F.shiftrightunsigned(F.xxhash64(*words), 8) + reduce(Column.__add__, words).bitwiseAND(F.lit(-1 << 56))

    long = (F.col("n_words") >= WORDS_PER_EDIT) & (F.length("line") >= LEAST_CHARS)
    runs = F.sort_array(F.array_distinct(F.slice(F.transform("_words", run), F.lit(1), F.col("n_words") - RUN + 1)))
    first = F.slice(runs, F.lit(1), RUN * word_edits(F.col("n_words")) + 1)
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
    mark = F.aggregate("_words", F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))
    return split.withColumns({"runs": F.when(long, first), "mark": F.when(long, mark)}).drop("_words")


def may_be_close(changed: Column, n_words: Column) -> Column:
    """False only for lines too different to be close: ``changed`` has the bits in which their marks differ."""
    return F.bit_count(changed) <= 2 * word_edits(n_words)


def word_code(line: Column) -> Column:
    """A character for every word, one of a million by its hash, so that edits of characters are edits of words."""
    code = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(1 << 20)) + (1 << 16)), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " "), code), "")), "UTF-32")


def rarest_runs(lines: DataFrame, kept: Kept) -> DataFrame:
    """``lines`` with each ``run`` by which a line is looked up: of its rarest runs, those that another line has too.

    Close lines share one of these runs as they do in any fixed order.  Lines
    around one common passage no longer meet in it, as the rest of them is rarer.
    """
    run = lambda i: F.xxhash64(F.substring("code", i, F.lit(RUN)))
    runs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("code") - RUN + 1), run))
    held = kept(lines.withColumn("runs", runs).drop("code"))

    def shared(index: DataFrame) -> DataFrame:
        return kept(index.join(index.groupBy("run").agg(F.count("*").alias("n")).where("n > 1"), "run"))

    met = in_slices(held.select("name", F.explode("runs").alias("run")), "run", shared)
    in_order = held.join(met.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("met")), "name")
    alone = F.size("runs") - F.size("met")  # the rarest of all
    first = F.slice("met", F.lit(1), F.greatest(RUN * word_edits(F.col("n_words")) + 1 - alone, F.lit(0)))
    return kept(in_order.withColumn("run", F.explode(first["run"])).drop("runs", "met"))


def close_long_lines(docs: DataFrame, lines: DataFrame, known: DataFrame, kept: Kept) -> DataFrame:
    """Links ``a, b`` that, with those ``known``, connect all long lines with few different words.

    ``lines`` has ``name, n_words, mark, runs``.
    """
    pairs = []

    def crowds(index: DataFrame) -> DataFrame:
        """The rows whose run is in more than two lines; lines that are alone with one other go to ``pairs``."""
        ends = [f(c).alias(a) for c, low, high in (("name", "a", "b"), ("n_words", "low", "high")) for f, a in ((F.min, low), (F.max, high))]
        shared = kept(index.groupBy("run").agg(F.count("*").alias("n"), F.bit_xor("mark").alias("changed"), *ends).where("n > 1"))
        two = (F.col("n") == 2) & (F.col("high") - F.col("low") <= word_edits(F.col("low")))
        pairs.append(shared.where(two & may_be_close(F.col("changed"), F.col("low"))).select("a", "b"))
        crowded, slot = shared.where("n > 2").select("run"), F.pmod("run", F.lit(FILTER_VALUES)).alias("slot")
        some = index.withColumn("slot", slot).join(F.broadcast(crowded.select(slot).distinct()), "slot", "left_semi").drop("slot")
        return kept(some.join(crowded, "run", "left_semi").select("name", "n_words", "mark", "run"))

    def with_codes(names: DataFrame) -> DataFrame:
        return kept(lines_named(docs, names).select("name", word_code(F.col("line")).alias("code")).distinct())

    def verified(found: DataFrame) -> DataFrame:
        found = kept(found.distinct())
        codes = with_codes(found.select(F.col("a").alias("name")).union(found.select("b")).distinct())
        both = found.join(codes.select(F.col("name").alias("a"), F.col("code").alias("x")), "a")
        both = both.join(codes.select(F.col("name").alias("b"), F.col("code").alias("y")), "b")
        most = word_edits(F.least(F.length("x"), F.length("y")))
        return kept(both.where(F.call_function("levenshtein", "x", "y", most) >= 0).select("a", "b"))

    index = in_slices(lines.select("name", "n_words", "mark", F.explode("runs").alias("run")), "run", crowds)
    one = index.groupBy("run", "n_words").agg(F.min("name").alias("a"), F.min_by("mark", "name").alias("_mark"))
    same_length = index.join(one, ["run", "n_words"]).where("a <> name")
    same_length = same_length.where(may_be_close(F.col("mark").bitwiseXOR(F.col("_mark")), F.col("n_words")))
    near = verified(reduce(DataFrame.union, pairs).union(same_length.select("a", F.col("name").alias("b"))))
    roots = connected_components(known.union(near)).withColumnRenamed("node", "name")
    rooted = index.join(roots, "name", "left").select("run", "name", "n_words", "mark", F.coalesce("root", "name").alias("root"))
    several = rooted.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low <> high")
    open_lines = kept(rooted.join(several.select("run", "n"), "run"))
    columns = ["name", "n_words", "mark", "root"]
    in_crowds = kept(open_lines.where(F.col("n") > CROWD).select(columns).distinct())
    left = open_lines.where(F.col("n") <= CROWD).select(*columns, "run")
    if not in_crowds.isEmpty():
        left = left.union(rarest_runs(in_crowds.join(with_codes(in_crowds.select("name")), "name"), kept))
    x, y = (left.select("run", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "xy")
    apart = (F.col("root_x") != F.col("root_y")) & (F.col("n_words_y") - F.col("n_words_x") <= word_edits(F.col("n_words_x")))
    apart &= may_be_close(F.col("mark_x").bitwiseXOR(F.col("mark_y")), F.col("n_words_x"))
    ordered = F.struct("n_words_x", "name_x") < F.struct("n_words_y", "name_y")
    return near.union(verified(x.join(y, "run").where(apart & ordered).select(F.col("name_x").alias("a"), F.col("name_y").alias("b"))))


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, body, removed, n_close`` of every text with a line that is no first occurrence, or has a close one.

    ``removed`` holds the numbers of its lines (from 0) that repeat an earlier
    one, exactly or over a chain of close lines; earlier means in a smaller
    ``doc_id`` or further up.  ``n_close`` counts its lines that some other
    line is close to: one edit away or, if long, with few different words.
    Lines under ``LEAST_CHARS`` characters repeat only exactly, and blank
    lines, which set paragraphs apart, always stay.  ``body`` is a hash of the
    text.  Equal rows count once.  Texts that share an id are compared with
    those of other ids, but not with each other.  Rows without an id are left
    alone.
    """
    with shuffles_released(docs.sparkSession):
        return _repeated_lines(docs)


def _repeated_lines(docs: DataFrame) -> DataFrame:
    found = occurrences(docs.where("doc_id is not null"))
    size = F.length("line")
    keys = {
        f"k{i}": F.when(size >= LEAST_CHARS, line_key(F.col("line"), n, low, high))
        for i, (n, low, high) in enumerate(
            (n, low, high)
            for n in (size, size - 1)
            for low, high in ((F.lit(0), F.floor(n / 2).cast("int")), (F.floor(n / 2).cast("int") + 1, n))
        )
    }
    keyed = with_runs(found).withColumns(keys)
    with scratch_tables(docs.sparkSession) as kept:
        lines = kept(keyed.groupBy("name", *keys, "n_words", "mark", "runs").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
        with scratch_tables(docs.sparkSession) as kept_here:
            links = kept(close_lines(docs, lines.where("k0 is not null").select("name", F.array(*keys).alias("keys")), kept_here))
        roots = connected_components(links.union(close_long_lines(docs, lines, links, kept)))
        grouped = stored(
            lines.join(roots, lines["name"] == roots["node"], "left")
            .where("n > 1 or root is not null")
            .select("name", "first", F.coalesce("root", "name").alias("root"), F.col("root").isNotNull().alias("close"))
        )
    keepers = grouped.groupBy("root").agg(F.min(F.struct("first", "name")).alias("kept"))
    verdicts = grouped.join(keepers, "root").select("name", "close", "first", (F.col("kept.name") == F.col("name")).alias("stays"))
    seen = found.select("doc_id", "body", "at", "name").join(verdicts, "name")
    stays = F.col("stays") & (F.col("first") == F.col("doc_id"))
    seen = seen.select("doc_id", "body", F.struct("name", "at", stays.alias("stays"), "close").alias("line"))
    by_doc = seen.groupBy("doc_id", "body").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    again = lambda x, i: ~x["stays"] | F.coalesce(F.get("lines", i - 1)["name"] == x["name"], F.lit(False))
    removed = F.sort_array(F.transform(F.filter("lines", again), lambda x: x["at"]))
    return by_doc.select("doc_id", "body", removed.alias("removed"), F.size(F.filter("lines", lambda x: x["close"])).alias("n_close"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``n_chars``, if there, counted anew; every row stays.

    Equal rows keep the same lines, and missing texts stay missing; see
    :func:`find_repeated_lines` for what counts as repeated.
    """
    found = find_repeated_lines(docs).where(F.size("removed") > 0)
    same = (docs["doc_id"] == found["doc_id"]) & (body(docs["text"]) == found["body"])
    lines = F.split(docs["text"], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), found["removed"])
    text = F.when(found["removed"].isNull(), docs["text"]).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        size = F.when(found["removed"].isNull(), docs["n_chars"]).otherwise(F.length(text))
        changed["n_chars"] = size.cast(docs.schema["n_chars"].dataType)
    return docs.join(found, same, "left").select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def document_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat earlier ones and which, and how many have a close twin."""
    docs = table(spark, tables_dir, "documents")
    counts = texts(docs).select("doc_id", body(F.col("text")), F.size(F.split("text", "\n")).alias("n_lines"))
    none = F.array().cast("array<int>")
    return counts.join(find_repeated_lines(docs), ["doc_id", "body"], "left").select(
        "doc_id",
        "n_lines",
        F.size(F.coalesce("removed", none)).alias("n_removed"),
        F.coalesce("removed", none).alias("removed"),
        F.coalesce("n_close", F.lit(0)).alias("n_close"),
    )
