"""Personal data in texts: what has a known form, and what stands where such data usually stands.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form and checked. They are the seeds of a bootstrapped extraction. The words around a seed
form patterns; a pattern is trusted if nearly all identifiers in it are of one kind,
and unknown identifiers in trusted patterns are taken for more of that kind. They
make further patterns trustworthy, until nothing new is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftwise.llm.quality_rules import bound
from liftwise.llm.tables import read_corpus, shared_folder, stored

KINDS = ["email", "ip", "card", "phone"]
IDENTIFIER = len(KINDS)
# What does not match at the start of a run of letters or digits does not match
# inside it either; possessive runs (++) and the tests for a run's start keep
# the search linear in texts of any length.
FORMS = [
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
    # An identifier: a word with a digit or @, with further numbers that follow it.
    r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [+(]?[0-9]\S*+)*+",
]
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LONGEST_IDENTIFIER = 100
CONTEXT_CHARS = 100


def matches(text: Column | str, form: str) -> Column:
    return F.regexp_extract_all(text, F.lit(form), F.lit(0))


def placed(kind: int, form: str) -> Column:
    """The matches of one kind, each with the length of the text since the one before, and an identifier's neighbours."""
    found = F.col(f"found_{kind}")

    def with_pieces(pieces: Column) -> Column:
        def item(match: Column, i: Column) -> Column:
            before, after = F.get(pieces, i), F.get(pieces, i + 1)
            near = [F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS), F.substring(after, 1, CONTEXT_CHARS)]
            return F.struct(F.lit(kind).alias("kind"), i.alias("place"), F.length(before).alias("gap"), match.alias("match"),
                            *(side.alias(name) if kind == IDENTIFIER else F.lit(None).cast("string").alias(name)
                              for side, name in zip(near, ("before", "after"))))
        return F.transform(found, item)

    return F.when(F.size(found) > 0, bound(F.split("text", form), with_pieces))


def located(documents: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """row and doc_id of every document; and row, kind, start, end, match, before and after of all valid matches."""
    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("*", *(matches("text", form).alias(f"found_{kind}") for kind, form in enumerate(FORMS)))
    items = F.flatten(F.array_compact(F.array(*(placed(kind, form) for kind, form in enumerate(FORMS)))))
    rows = stored(found.select("row", "doc_id", items.alias("items")), folder, "found")
    length = F.length("match")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("place"))
    digits = F.regexp_replace("match", "[^0-9]", "")
    valid = (F.when(F.col("kind") == KINDS.index("ip"), F.col("match").rlike(rf"^(?:{IP_PART}\.){{3}}{IP_PART}$"))
             .when(F.col("kind") == KINDS.index("card"), F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
             .when(F.col("kind") == KINDS.index("phone"), F.length(digits).between(8, 15)).otherwise(True))
    spans = (rows.select("row", F.inline("items")).withColumn("end", end).withColumn("start", F.col("end") - length)
             .where(valid).drop("place", "gap"))
    return rows.select("row", "doc_id"), stored(spans, folder, "spans")


def identifiers(spans: DataFrame) -> DataFrame:
    """row, start, end, instance, kind and patterns of every identifier; kind is null if it holds no known data."""
    known = F.col("kind") != IDENTIFIER
    row = Window.partitionBy("row")
    earlier = F.max(F.when(known, F.struct("end", "kind"))).over(row.orderBy("start"))
    later = F.min(F.when(known, F.struct("start", "kind"))).over(row.orderBy(F.desc("start")))
    overlapped = (F.when(earlier.end > F.col("start"), earlier.kind)
                  .when(later.start < F.col("end"), later.kind))
    short = F.length("match") <= LONGEST_IDENTIFIER
    core = F.regexp_replace(F.when(short, F.col("match")), r"^[^\p{L}\p{N}+]+", "")
    lead = F.length("match") - F.length(core)
    instance = F.regexp_replace(core, r"[^\p{L}\p{N}]+$", "")
    left, right = F.lower("before"), F.lower("after")
    word, two = r"(\S+)\s*$", r"(\S+\s+\S+)\s*$"
    sides = [(F.regexp_extract(left, two, 1), F.lit("")), (F.regexp_extract(left, word, 1), F.regexp_extract(right, r"^\s*(\S+)", 1)),
             (F.lit(""), F.regexp_extract(right, r"^\s*(\S+\s+\S+)", 1))]
    patterns = [F.when((a != "") | (b != ""), F.concat(a, F.lit(" _ "), b)) for a, b in (sides[0], sides[2])]
    patterns.append(F.when((sides[1][0] != "") & (sides[1][1] != ""), F.concat(sides[1][0], F.lit(" _ "), sides[1][1])))
    return (spans.withColumn("known", overlapped).where(~known & short)
            .select("row", (F.col("start") + lead).alias("start"), (F.col("start") + lead + F.length(instance)).alias("end"),
                    instance.alias("instance"), F.col("known").alias("kind"),
                    F.array_compact(F.array(*patterns)).alias("patterns"))
            .where("instance != ''"))


def discovered(mentions: DataFrame, folder: str, support: int, trust: float) -> DataFrame | None:
    """instance and kind of the identifiers that trusted patterns reveal, or None.

    Each round scores all patterns by their instances, and then all unknown instances by their patterns.
    """
    links = stored(mentions.select("instance", "kind", F.explode("patterns").alias("pattern"))
                   .groupBy("instance", "pattern").agg(F.max("kind").alias("kind")), folder, "links-0")
    number, every = 0, None
    while True:
        number += 1
        per_kind = F.array(*(F.struct(F.count_if(F.col("kind") == k).alias("members"), F.lit(k).alias("kind"))
                             for k in range(len(KINDS))))
        scores = (links.groupBy("pattern").agg(F.count("*").alias("size"), F.array_max(per_kind).alias("best"))
                  .select("pattern", "best.*", (F.col("best.members") / F.col("size")).alias("score"))
                  .where((F.col("members") >= support)))
        # An unknown instance doesn't speak against its own patterns: it is what they are asked about.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-6)))))
        told = (links.where("kind is null").select("instance", "pattern").join(scores.where(F.col("score") >= trust), "pattern")
                .groupBy("instance", "kind").agg((1 - doubt).alias("sure"))
                .groupBy("instance").agg(F.max(F.struct("sure", "kind")).alias("best"))
                .where(F.col("best.sure") >= trust).select("instance", F.col("best.kind").alias("new_kind")))
        told = stored(told, folder, f"told-{number}")
        if told.isEmpty():
            return every
        every = told if every is None else every.unionByName(told)
        links = stored(links.join(told, "instance", "left").select(
            "instance", "pattern", F.coalesce("kind", "new_kind").alias("kind")), folder, f"links-{number}")


def listed(condition: Column) -> Column:
    """The spans for which ``condition`` holds as ``kind:start:end``, comma-separated, by kind and place."""
    spans = F.sort_array(F.collect_list(F.when(condition, F.struct("kind", "start", "end"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def find_personal_data(documents: DataFrame, folder: str, support: int = 5, trust: float = 0.9) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_spans and spans of every document (doc_id, text).

    base_spans lists what was found by form, as ``kind:start:end`` in characters,
    and the counts belong to it. spans has the discovered identifiers, too. A pattern is two words before, two after,
    or one on each side of an identifier, which is a word with a digit or @. It is
    trusted if it holds ``support`` different ones of a kind, and these are a
    share of ``trust`` of all. Identifiers of more than 100 characters
    aren't discovered. A null or empty text has no spans, repeated rows each get
    a row, and other columns are ignored. Intermediate tables go to ``folder``.
    """
    rows, spans = located(documents, folder)
    mentions = stored(identifiers(spans), folder, "identifiers")
    found = discovered(mentions, folder, support, trust)
    base = F.col("base")
    every = spans.where(F.col("kind") != IDENTIFIER).select("row", "kind", "start", "end", F.lit(True).alias("base"))
    if found is not None:
        more = mentions.where("kind is null").drop("kind").join(found, "instance")
        every = every.unionByName(more.select("row", F.col("new_kind").alias("kind"), "start", "end", F.lit(False).alias("base")))
    per_row = every.groupBy("row").agg(
        *(F.count_if(base & (F.col("kind") == k)).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        listed(base).alias("base_spans"), listed(F.lit(True)).alias("spans"))
    return rows.join(per_row, "row", "left").drop("row").fillna(0, [f"n_{name}" for name in KINDS]).fillna(
        "", ["base_spans", "spans"])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of what was found by form, and all spans."""
    found = find_personal_data(read_corpus(spark, sf_dir, "documents"), shared_folder(spark, "personal_data"))
    return found.select("doc_id", *(f"n_{name}" for name in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
