"""Personal data: patterns, and the words that give a person away.

Addresses, card and phone numbers are found by pattern.  Words near them can
reveal them just as well once the pattern itself is masked.  How strongly is
estimated from the corpus: the pointwise mutual information of a word and a
protected value, as a share of all the information in the value.  Words above
one threshold are generalised to a placeholder, above a higher one removed,
wherever they stand in a text that holds the value.

Most values occur once, which is too little to judge the words beside them.  So
each value also counts for its family, such as all addresses at one domain or
all numbers with one prefix, and a word that accompanies the family is masked
in texts where it stands beside a member.  Names that an address spells out
need no further company: chance does not put them there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import span_text, stored, table, texts
from filmlytics.session import ship_library

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of a protected value that can reveal it.
REACH = 8
#: Different surroundings in which a word must accompany a value before it counts; copies of one passage count once.
SUPPORT = 5
#: Documents' worth of chance company that every word is credited with.
SMOOTHING = 0.5
#: Shares of a value's information at which a word is generalised and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits that it could have begun earlier in, which the lookbehind states.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Around every ``@``, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def protected(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every protected value, by kind and place."""
    found = [("email", *span) for span in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def family(kind: str, value: str) -> str:
    """What a value has in common with its like: the domain, the network, or the first digits."""
    if kind == "email":
        return value[value.index("@") :].lower()
    if kind == "ip":
        return f"{kind} {value.rpartition('.')[0]}"
    digits = re.sub(r"[^0-9]", "", value)
    return f"{kind} {digits[:6] if kind == 'card' else digits[:-4]}"


def outside(words: list[re.Match], addresses: list[tuple[int, int]]) -> list[re.Match]:
    """The words that are no part of an address, the only protected values with letters; ``addresses`` are in order."""
    before = lambda m: bisect_left(addresses, (m.end(), 0)) - 1
    return [m for m in words if before(m) < 0 or addresses[before(m)][1] <= m.start()]


def surroundings(text: str, spans: list[tuple[str, int, int]], reach: int = REACH) -> list[dict]:
    """The words near each protected value: the value, its family, the word, and a digest of the words beside the value.

    Words that an address spells out before its ``@`` come with ``named`` set.
    """
    out, addresses = [], [(s, e) for kind, s, e in spans if kind == "email"]
    for kind, start, end in spans:
        before = [*_TERM.finditer(text, max(0, start - 40 * reach), start)][-reach:]
        after = [m for m, _ in zip(_TERM.finditer(text, end), range(reach)) if m.start() < end + 40 * reach]
        near = outside(before + after, addresses)
        value = {"value": text[start:end], "family": family(kind, text[start:end])}
        beside = hash_of(" ".join(m[0] for m in near))
        out += [{**value, "term": m[0].lower(), "beside": beside, "named": False} for m in near]
        if kind == "email":
            names = {m[0].lower() for m in _TERM.finditer(text, start, text.index("@", start))}
            out += [{**value, "term": name, "beside": 0, "named": True} for name in sorted(names)]
    return out


def places(text: str, spans: list[dict], kinds: dict[str, str]) -> list[dict]:
    """Every place of the words in ``kinds``, outside the protected values in ``spans``."""
    words = [m for m in _TERM.finditer(text) if m[0].lower() in kinds]
    free = outside(words, [(s["start"], s["end"]) for s in spans if s["kind"] == "email"])
    return [{"kind": kinds[m[0].lower()], "start": m.start(), "end": m.end()} for m in free]


def hash_of(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


SPAN = "array<struct<kind:string,start:int,end:int>>"
SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
NEAR = "array<struct<value:string,family:string,term:string,beside:long,named:boolean>>"


def find_protected(docs: DataFrame) -> DataFrame:
    """``doc_id, row, spans, near, text`` of every row, the text only if it has spans; ``row`` tells repeated ids apart."""
    ship_library(docs.sparkSession)
    span = pa.list_(pa.struct(SPAN_FIELDS))
    near = pa.list_(pa.struct([("value", pa.string()), ("family", pa.string()), ("term", pa.string()), ("beside", pa.int64()), ("named", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(text, protected(text)) for text in batch["text"].to_pylist()]
            columns = [
                pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for _, spans in found], span),
                pa.array([surroundings(text, spans) if spans else [] for text, spans in found], near),
                pa.array([text if spans else None for text, spans in found], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "spans", "near", "text"])

    return texts(docs).mapInArrow(run, f"doc_id long, spans {SPAN}, near {NEAR}, text string").withColumn("row", F.monotonically_increasing_id())


def term_documents(docs: DataFrame) -> DataFrame:
    """``term, n``: the number of documents that hold each word."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def handed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["term", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update({*_TERM.findall(text.lower())})
                if len(held) >= HELD_WORDS:
                    yield handed()
        yield handed()

    return texts(docs).select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(docs: DataFrame, found: DataFrame, support: int = SUPPORT, generalise: float = GENERALISE) -> DataFrame:
    """``entity, term, share``: words that reveal at least ``generalise`` of the information in a protected value or a family."""
    near = found.select("row", F.explode("near").alias("x")).select("row", "x.*")
    near = near.select("row", F.explode(F.array("value", F.when(~F.col("named"), F.col("family")))).alias("entity"), "term", "beside", "named").where("entity is not null")
    # Two steps, so that a value that a third of the rows share is counted where it lies before it moves.
    once = near.groupBy("entity", "term", "beside").agg(F.count_distinct("row").alias("n"), F.max("named").alias("named"))
    together = once.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("places"), F.max("named").alias("named"))
    entities = near.groupBy("entity", "row").agg(F.lit(1).alias("one")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    total = docs.agg(F.greatest(F.count("*"), F.lit(2)).alias("n")).scalar()
    known = together.where((F.col("places") >= support) | F.col("named")).join(entities, "entity").join(term_documents(docs), "term")
    known = known.withColumn("_rate", F.col("n_entity") / total).where("_rate < 1")
    # An address spells its names out each time; a text with two surroundings of a value still is one text.
    both = F.when(F.col("named"), F.col("n_entity")).otherwise(F.least("both", "n_entity"))
    chance = (F.least(both, "n") + SMOOTHING * F.col("_rate")) / (F.col("n") + SMOOTHING)
    share = 1 - F.ln(chance) / F.ln("_rate")
    return known.select("entity", "term", share.alias("share")).where(F.col("share") >= generalise)


def findings(docs: DataFrame) -> DataFrame:
    """``doc_id, text, found`` for every row, the text only if there are findings; see :func:`find_personal_data`."""
    found = stored(find_protected(docs))
    terms = stored(revealing_terms(docs, found))
    value = lambda s: F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])
    values = found.select("row", F.explode(F.array_distinct(F.transform("spans", value))).alias("entity"))
    # A family may be known by many words and lie in many texts, so only words that stand beside a member count.
    beside = found.select("row", F.explode("near").alias("x")).select("row", F.col("x.family").alias("entity"), "x.term").distinct()
    known = values.join(terms, "entity").select("row", "term", "share").union(beside.join(terms, ["entity", "term"]).select("row", "term", "share"))
    kind = F.when(F.max("share") >= REMOVE, "remove").otherwise("generalise").alias("kind")
    known = known.groupBy("row", "term").agg(kind)
    known = known.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ("text", "spans", "kinds")))
            more = pa.array([places(text, spans, dict(kinds)) for text, spans, kinds in rows], pa.list_(pa.struct(SPAN_FIELDS)))
            yield pa.RecordBatch.from_arrays([batch["row"], more], ["row", "more"])

    more = found.join(known, "row").select("row", "text", "spans", "kinds").mapInArrow(run, f"row long, more {SPAN}")
    joined = found.select("row", "doc_id", "text", "spans").join(more, "row", "left")
    return joined.select("doc_id", "text", F.concat("spans", F.coalesce("more", F.array().cast(SPAN))).alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found`` for every row: ``kind, start, end`` (characters, end exclusive) of all that should go.

    Kinds are those found by pattern, and ``generalise`` and ``remove`` for
    words that reveal a protected value in the same text.  Missing texts count as
    empty, repeated rows stay repeated, and other columns are ignored.
    """
    return findings(docs).select("doc_id", "found")


def sanitise(text: str, found: list[dict]) -> str:
    """The text with its findings masked by their kind, and revealing words masked or cut."""
    out, at = [], 0
    for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at : span["start"]], "" if span["kind"] == "remove" else f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def sanitised_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of every row with all personal data masked; missing texts come back empty.

    What is found depends on the text alone, so rows are matched to findings by
    a digest of it, and repeated or missing ids do no harm.
    """
    digest = F.sha2("text", 256).alias("digest")
    found = findings(docs).where(F.size("found") > 0).groupBy(digest).agg(F.first("found").alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = [sanitise(text, spans or []) for text, spans in zip(batch["text"].to_pylist(), batch["found"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(masked, pa.string())], ["doc_id", "text"])

    rows = texts(docs).withColumn("digest", F.sha2("text", 256))
    return rows.join(found, "digest", "left").select("doc_id", "text", "found").mapInArrow(run, "doc_id long, text string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans by kind, a digest of those found by pattern, and all spans."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_text(F.filter("found", lambda f: f["kind"].isin(*KINDS)), KINDS, by_kind=True), 256).alias("base_sha256"),
        span_text(F.col("found"), (*KINDS, "generalise", "remove"), by_kind=True).alias("spans"),
    )
