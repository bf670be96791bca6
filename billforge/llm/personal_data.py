"""Find and redact personal data with DataFrame functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import blocks

#: Formats that count by themselves once their check holds. Possessive
#: repetition and the look-behinds keep matching linear in the length of a text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: What else may be personal or secret: runs with a digit, and grouped numbers.
CANDIDATE = (r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{8,}+"
             r"|(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
NAMED = r"(?i)(token|key|secret|passw|card|account|phone|tel|call|contact|ssn)"
PASSWORD = r"(?i)(passw|pwd|passphrase|secret)"
GROUPED = r"^\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}$"
WORDED = r"[a-z]{3,}[_/-]|[_/-][a-z]{3,}"
#: Labelled candidates that teach the trees: texts with a personal or secret one, and texts whose candidates are neither. All are made up.
PERSONAL = [(f"{before}{value}", value) for befores, values in [
    (("call ", "phone: ", "reach me on ", "", "tel. ", "+1 ", "my number is ", "fax "), ("(555) 010-4477", "555-010-2368", "555 010 9921", "555.010.7713")),
    (("call ", "phone: ", "tel "), ("5550104477", "5550102368")),
    (("ssn ", "SSN: "), ("078-05-1120", "219-09-9999")),
    (("password: ", "passwd=", "pwd = '", "the password is ", "secret: "), ("hunter22", "Tr0ub4dor3", "x7Kp92Lm", "blue-horse-42", "correct7horse9staple")),
    (("token = \"", "api_key: ", "secret='", "access key = "), ("9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "sk9Qw3Er7Ty1Ui5Op2As", "AKx83hdT62bsQ91z", "q8Zr4Tn6Wc2Yb0Lm5Kd7Hs3G")),
] for before in befores for value in values]
IMPERSONAL = [f"{before}{value}" for befores, values in [
    (("on ", "date: ", "", "released ", "call on "), ("2024-01-15", "20240115", "2023-11-30", "15-01-2024")),
    (("order ", "id: ", "", "at ", "part no. ", "isbn "), ("1700000000", "0-306-40615-2", "978-0-306-40615-7", "00012345678", "4111111111111112", "12345678901234567890", "1000-2000")),
    (("see ", "commit ", "", "id = ", "import ", "version: "), ("utf8_decode", "src/lib2/main", "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "123e4567-e89b-12d3-a456-426614174000", "windows11", "0x7ffe1234", "python3-dev", "abc123def456")),
    (("key = ", "token: ", "account = "), ("user_id_12345", "parse_token2", "config/keys/id1", "column_2")),
    (("the key to ", "contact the ", "call "), ("windows11", "utf8_decode", "area51-north")),
] for before in befores for value in values]
TREES, RATE = 40, 0.4
PRECISION = 0.95
SPANS = "array<struct<start:int,end:int,kind:string>>"


def _found(text: Column, pattern: str, needs: Column) -> Column:
    """All matches of a pattern as (start, end, value), in code points; ``needs`` is a cheap test that texts with a match pass."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(values), F.lit(0)))
    empty = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,value:string>>))")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value")))).alias("found"))

    pairs = F.zip_with(gaps, values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.when(needs, F.aggregate(pairs, empty, step, lambda s: s["found"])).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number of 12 to 19 digits has a right check digit."""
    digits = F.reverse(_digits(value))
    each = F.transform(F.split(F.substring(digits, 1, 19), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.when(F.length(digits).between(12, 19), F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0).otherwise(False)


def _small_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Packed documents with their certain spans (``base``) and what else to judge (``others``)."""
    text, digit = F.col("text"), F.col("text").rlike("[0-9]")
    rules = {"email": (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)), "ip": (IP, digit, _small_parts), "card": (CARD, digit, _luhn),
             "phone": (PHONE, F.contains(text, F.lit("+")), lambda v: F.length(_digits(v)).between(9, 15))}
    for kind, (pattern, needs, holds) in rules.items():
        docs = docs.withColumn(kind, F.filter(_found(text, pattern, needs), lambda m: holds(m["value"])))
    docs = docs.withColumn("others", _found(text, CANDIDATE, digit))
    return docs.withColumn("others", F.when(F.size("others") > 0, F.transform("others", lambda m: m.withField("before", F.substring(text, F.greatest(m["start"] - 23, F.lit(1)), F.least(m["start"], F.lit(24)))))))


def _features(m: Column) -> dict[str, Column]:
    """Whole numbers that describe the format of a candidate and what stands before it."""
    digits, size = F.length(_digits(m["value"])), F.length(m["value"])
    steps = lambda x, *at: sum((F.when(x >= a, 1).otherwise(0) for a in at), F.lit(0))
    return {"digits": steps(digits, 9, 12, 16, 20), "size": steps(size, 12, 17, 24, 36), "letters": m["value"].rlike("[A-Za-z]").cast("int"),
            "parted": m["value"].rlike("[ ().-]").cast("int"), "grouped": m["value"].rlike(GROUPED).cast("int"), "worded": m["value"].rlike(WORDED).cast("int"),
            "named": F.when(m["before"].rlike(PASSWORD), 2).when(m["before"].rlike(NAMED), 1).otherwise(0), "assigned": m["before"].rlike("([=:]| is) ?[\"']?$").cast("int")}


def examples(spark: SparkSession) -> DataFrame:
    """PERSONAL and IMPERSONAL as (text, personal), where ``personal`` lists the values to find."""
    rows = [*PERSONAL, *((text, "") for text in IMPERSONAL)]
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(text).alias("text"), F.array(F.lit(value)).alias("personal")) for text, value in rows])))


def boost(cells: list[tuple[dict[str, int], int, int]]) -> tuple[list[tuple], float]:
    """Gradient-boosted trees of depth two over counted feature cells, and the threshold of their score.

    A cell is (features, candidates, personal ones). A tree is (feature, limit,
    below, above), where each side is (feature, limit, value below, value above).
    Candidates with letters and those without are calibrated apart: the last tree
    moves the lowest score from which on PRECISION of a kind are personal to 0.
    """
    scores, trees = [0.0] * len(cells), []
    splits = sorted({(f, v) for x, _, _ in cells for f, v in x.items()})

    def stump(rows: list[int], errors: list[tuple[float, float]]) -> tuple[float, tuple]:
        def side(part: list[int]) -> tuple[float, float]:
            g, h = sum(errors[i][0] for i in part), sum(errors[i][1] for i in part) + 1.0
            return g * g / h, RATE * g / h
        best = None
        for f, v in splits:
            low, high = side([i for i in rows if cells[i][0][f] < v]), side([i for i in rows if cells[i][0][f] >= v])
            if best is None or low[0] + high[0] > best[0] + 1e-9:
                best = low[0] + high[0], (f, v, low[1], high[1])
        return best

    for _ in range(TREES if cells else 0):
        chance = [1 / (1 + math.exp(-s)) for s in scores]
        errors = [(pos - n * p, n * p * (1 - p)) for (_, n, pos), p in zip(cells, chance)]
        options = []
        for f, v in splits:
            low, high = (stump([i for i, c in enumerate(cells) if (c[0][f] >= v) == up], errors) for up in (False, True))
            options.append((low[0] + high[0], (f, v, low[1], high[1])))
        tree = max(options, key=lambda o: o[0])[1]
        trees.append(tree)
        for i, (x, _, _) in enumerate(cells):
            f, v, a, b = tree[3] if x[tree[0]] >= tree[1] else tree[2]
            scores[i] += b if x[f] >= v else a
    limits = []
    for letters in (0, 1):
        limit, seen, right = float("inf"), 0, 0
        own = [(s, n, pos) for s, (x, n, pos) in zip(scores, cells) if x["letters"] == letters]
        for score, n, pos in sorted(own, reverse=True):
            seen, right = seen + n, right + pos
            if right >= PRECISION * seen:
                limit = score - 1e-9
        limits.append(("letters", 1, -limit, -limit))
    return [*trees, ("letters", 1, *limits)], 0.0


def learn_trees(labelled: DataFrame) -> tuple[list[tuple], float]:
    """Fit the trees on the candidates in ``text``; those that the array ``personal`` lists are personal or secret, all others are not.

    The driver gets one row per combination of feature values.
    """
    found = _with_candidates(blocks.packed(labelled)).select(F.col("doc.personal").alias("personal"), F.explode("others").alias("m"))
    features = _features(F.col("m"))
    counted = found.select(*[c.alias(f) for f, c in features.items()], F.array_contains("personal", F.col("m.value")).cast("int").alias("yes")).groupBy(*features).agg(F.count("*").alias("n"), F.sum("yes").alias("yes"))
    return boost([({f: r[f] for f in features}, r["n"], r["yes"]) for r in counted.orderBy(*features).collect()])


def _score(m: Column, trees: list[tuple]) -> Column:
    x = _features(m)
    leaf = lambda side: F.when(x[side[0]] >= side[1], side[3]).otherwise(side[2])
    return sum((F.when(x[f] >= v, leaf(high)).otherwise(leaf(low)) for f, v, low, high in trees), F.lit(0.0))


def find_personal_data(docs: DataFrame, model: tuple[list[tuple], float] | None = None, text: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and what resembles them or a secret.

    Formats with a check of their own always count. Further candidates count if
    boosted trees score them above the calibrated threshold; ``model`` comes
    from :func:`learn_trees`, by default fitted on :func:`examples`, so what
    counts does not depend on how often it occurs in ``docs``.

    Returns the columns of ``docs`` with base (spans of the checked formats) and
    spans (all), arrays of (start, end, kind) in code points, end exclusive, by
    start. Kinds of further spans are ``number`` and ``secret``; they overlap no
    checked one. A null or empty text has none. Each row is judged alone.
    """
    trees, threshold = model or learn_trees(examples(docs.sparkSession))
    found = _with_candidates(blocks.packed(docs, text))
    order = {kind: i for i, kind in enumerate(KINDS)}
    checked = F.concat(*[F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(order[kind]).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))) for kind in KINDS])
    found = found.withColumn("base", F.coalesce(F.array_sort(checked), F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")))
    free = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    more = F.transform(F.filter("others", lambda m: (_score(m, trees) >= threshold) & free(m)), lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), m["end"].alias("end"), F.when(m["value"].rlike("[A-Za-z]"), "secret").otherwise("number").alias("kind")))
    found = found.withColumn("spans", F.when(F.size("others") > 0, F.array_sort(F.concat("base", more))).otherwise(F.col("base")))
    plain = lambda name: F.transform(name, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))).alias(name)
    return blocks.unpacked(found.select("doc", "text", plain("base"), plain("spans")), ["text", "base", "spans"])


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Put a mark such as ``[email]`` in place of each span that :func:`find_personal_data` returned, and drop the spans.

    Spans that overlap become one mark, that of the first.
    """
    whole = blocks.column(text)
    start = F.expr("named_struct('at', 0, 'parts', cast(array() as array<string>))")

    def step(state: Column, m: Column) -> Column:
        cut = F.array(F.substring(whole, state["at"] + 1, m["start"] - state["at"]), F.concat(F.lit("["), m["kind"], F.lit("]")))
        return F.struct(F.greatest(state["at"], m["end"]).alias("at"), F.when(m["start"] >= state["at"], F.concat(state["parts"], cut)).otherwise(state["parts"]).alias("parts"))

    joined = F.aggregate("spans", start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(whole, s["at"] + 1, F.length(whole))))
    return found.withColumn(text, F.when(F.size("spans") > 0, joined).otherwise(whole)).drop("base", "spans")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document of ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda name: F.array_join(F.transform(name, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",")
    counts = [F.size(F.filter("base", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
