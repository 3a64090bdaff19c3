"""Personal data in texts: exact patterns, and candidates judged by boosted trees.

Four patterns with their own checks find e-mail addresses, IP addresses, payment
cards and phone numbers; their spans always count.  Keys, passwords, account and
other numbers, disguised, network and postal addresses have no exact pattern, so generators
with a high recall propose spans for them, which may overlap.  Gradient-boosted
trees judge every candidate by its format and by the words before it.

The trees are trained on the candidates at hand.  Clear cases label themselves:
a credential named just before, a known key prefix or a number that passes its
check is positive; a date with a time, a UUID, a bare digest, a version, an order
number or a long word without digits is negative.  Candidates that are neither
are left out of training.  Made-up sentences of both labels, from which the same
generators take candidates, are always added: small tables have trees as well, and
kinds that a corpus hardly holds are learned.  A held-out part of the labelled
candidates sets the threshold: the lowest score that keeps the wanted precision.

Patterns are possessive and start only where a run of characters starts, so the
time stays linear in the length of a text.
"""

from __future__ import annotations

import json
import random
from functools import lru_cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read, saved

#: Kinds in the order in which spans with the same start are listed, with their patterns.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "disguised": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[\[(](?:at|@)[\])] ?[a-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]++)++",
    # not the digits at either end of a UUID
    "number": r"(?<![A-Za-z0-9])(?<![0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-)[0-9](?:[ ()./-]{0,2}[0-9]){8,}+(?![A-Za-z0-9]|-[0-9A-Fa-f]{4}-)",
    "key": r"(?<![A-Za-z0-9_-])(?:(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{10,}+|[A-Za-z]{20,}+)",
    # a password that is too short or too plain to be taken for a key
    "secret": r"""(?<=[\s:="'])(?<=(?i:password|passwd|passcode|passphrase|pwd|secret)(?: is|["']?\s?[:=])\s?["']?)(?!(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{10})[^\s"'=:,;<>]{4,}+""",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "ipv6": r"(?<![0-9A-Za-z:.])(?=:*+[0-9A-Fa-f])(?:[0-9A-Fa-f]{0,4}:){2,7}+[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])",
    "street": r"(?<![A-Za-z0-9])(?:[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Square|Way)|[A-Z][a-zäöüß]{2,20}(?:straße|strasse|weg|platz|gasse) [0-9]{1,4}[a-z]?)(?![A-Za-z0-9])",
}
#: Characters without which a text holds no match of a pattern.
NEEDED = {"email": "@", "ipv6": ":"}
KINDS = [*BASE, *CANDIDATES]
CONTEXT = 24  # characters before a candidate
LABEL_WEIGHT = 10_000  # of all the corpus's candidates of one label together, at most
EXAMPLE_WEIGHT = 10.0  # of a made-up candidate, against one of the corpus
PRECISION = 0.98
FEATURES = ["length", "digits", "upper", "lower", "switches", "pieces", "assigned", "quoted", "sentence", "private", "numbered", "kind", "valid", "harmless", "named"]
CREDENTIAL = r"""(?i)(?:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key)["' ]*[=:]["' ]*$"""
KNOWN_KEY = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk-[A-Za-z0-9_-]{20,})$"
#: Words before a candidate that speak for personal data, and those that name a number which is none.
PRIVATE = r"(?i)(?:passw(?:or)?d|pwd|secret|token|key|card|visa|phone|tel|mobile|call|account)\b[^\n]{0,12}$"
NUMBERED = r"(?i)\b(?:order|invoice|ticket|tracking|reference|ref|version|release|build|commit|revision|isbn|article)\b[ .:#]*(?:(?:id|no|nr|number|code)\b)?[ .:#]*$"
_MONTH, _DAY = "(?:0[1-9]|1[0-2])", "(?:0[1-9]|[12][0-9]|3[01])"
_DATE = f"(?:(?:19|20)[0-9]{{2}}[ ./-]?{_MONTH}[ ./-]?{_DAY}|{_DAY}[./-]{_MONTH}[./-](?:19|20)[0-9]{{2}}|{_MONTH}[/-]{_DAY}[/-](?:19|20)[0-9]{{2}})"
_MOMENT = f"{_DATE}(?:[ T_-]{{0,3}}(?:[01][0-9]|2[0-3])(?:[.-]?[0-5][0-9]){{0,2}}Z?)?"
_UUID = "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
_VERSION = "v?[0-9]+(?:[._-][0-9]+)*[._-]?(?:rc|alpha|beta|dev|post|snapshot)[._-]?[0-9]*"
#: Values that look like candidates but have another meaning.
HARMLESS = f"^(?:{_MOMENT}(?:[ /_-]{{1,3}}{_MOMENT})?|{_UUID}|{_VERSION}|[A-Za-z]+|[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}})$"
DIGEST = "^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
_BLOCK = 128


def _running_total(sizes: Column) -> Column:
    """For each element the sum of those before it; by blocks, so that long arrays aren't copied for each element."""
    zero = F.lit(0)

    def before(values: Column) -> Column:
        return F.aggregate(values, F.array(zero), lambda out, x: F.concat(out, F.array(F.element_at(out, -1) + x)))

    blocks = F.transform(F.sequence(zero, F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")), lambda b: F.slice(sizes, b * _BLOCK + 1, _BLOCK))
    sums = before(F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, x: a + x)))
    return F.flatten(F.zip_with(blocks, F.slice(sums, 1, F.size(blocks)), lambda block, base: F.transform(F.slice(before(block), 1, F.size(block)), lambda x: x + base)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: What a match of a base pattern must also fulfil.
CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda value: (F.length(_digits(value)) <= 19) & F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _with_spans(texts: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add the array ``name`` of the pattern's matches: start, kind, end, value and the characters before.

    Splitting the text at the matches gives what lies between them, and so their places.
    """
    some = F.size("_found") > 0
    matches = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
    texts = texts.withColumn("_found", F.when(F.contains("_text", F.lit(NEEDED[name])), matches).otherwise(F.array().cast("array<string>")) if name in NEEDED else matches)
    parts = F.zip_with(F.slice(F.split("_text", pattern, -1), 1, F.size("_found")), "_found", lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"), value.alias("value")))
    texts = texts.withColumn("_parts", F.when(some, parts))
    texts = texts.withColumn("_at", F.when(some, _running_total(F.transform("_parts", lambda p: p["gap"] + F.length(p["value"])))))
    span = lambda p, at: F.struct((at + p["gap"]).alias("start"), F.lit(KINDS.index(name)).alias("kind"), (at + p["gap"] + F.length(p["value"])).alias("end"), p["value"].alias("value"), p["before"].alias("before"))
    empty = F.array().cast("array<struct<start: int, kind: int, end: int, value: string, before: string>>")
    return texts.withColumn(name, F.when(some, F.zip_with("_parts", "_at", span)).otherwise(empty)).drop("_found", "_parts", "_at")


def _bare(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def _valid(name: str) -> Column:
    return _bare(F.filter(name, lambda s: CHECKS[name](s["value"])))


def _account_number(value: Column) -> Column:
    """Whether the check digits of an international bank account number are right."""
    signs = F.regexp_extract_all(F.concat(F.substr(F.replace(value, F.lit(" ")), F.lit(5)), F.left(value, F.lit(4))), F.lit("[A-Z0-9]"), F.lit(0))
    numbers = F.transform(signs, lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(numbers, F.lit(0), lambda rest, x: F.pmod(rest * F.when(x > 9, 100).otherwise(10) + x, F.lit(97))) == 1


def _features(candidates: DataFrame) -> DataFrame:
    """One row a candidate with its features and, in clear cases, a label."""
    share = lambda pattern: (F.length(F.regexp_replace("value", pattern, "")) / F.length("value")).cast("double")
    number = _digits(F.col("value"))
    of_kind = lambda *names: F.col("kind").isin([KINDS.index(name) for name in names])
    right_number = F.length(number).between(12, 19) & F.call_function("luhn_check", number) | F.col("before").endswith("+") & F.length(number).between(9, 15)
    right_address = F.col("value").rlike("^(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}$|::")
    valid = F.when(of_kind("number"), right_number).when(of_kind("iban"), _account_number(F.col("value"))).when(of_kind("ipv6"), right_address).otherwise(of_kind("street"))
    private, numbered = F.col("before").rlike(PRIVATE), F.col("before").rlike(NUMBERED)
    plain = of_kind("secret") & F.col("value").rlike("^[A-Za-z]+[.!?]?$")  # often a word of the sentence, not a password
    named = F.col("before").rlike(CREDENTIAL) & ~plain | F.col("value").rlike(KNOWN_KEY) | of_kind("disguised")
    harmless = F.col("value").rlike(HARMLESS) & ~of_kind("secret") | F.col("value").rlike(DIGEST) & ~private
    features = candidates.select(
        "*", F.log1p(F.length("value")).alias("length"), share("[^0-9]").alias("digits"), share("[^A-Z]").alias("upper"), share("[^a-z]").alias("lower"),
        (F.size(F.split("value", "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) / F.length("value")).alias("switches"),
        F.size(F.split("value", "[^A-Za-z0-9]+")).cast("double").alias("pieces"),
        F.col("before").rlike(r"""[=:]["' ]*$""").cast("double").alias("assigned"), F.col("before").rlike("""["']$""").cast("double").alias("quoted"),
        F.col("before").rlike(r"(?:^|[.!?\n]) *$").cast("double").alias("sentence"),
        *(c.cast("double").alias(name) for name, c in (("private", private), ("numbered", numbered), ("valid", valid), ("harmless", harmless), ("named", named))))
    return features.withColumn("label", F.expr("CASE WHEN named = 1 THEN 1D WHEN harmless = 1 THEN 0D WHEN valid = 1 THEN 1D WHEN numbered = 1 THEN 0D END"))


@lru_cache(maxsize=1)
def _made_up() -> str:
    """Labelled sentences as JSON; every value is drawn at random and belongs to nobody."""
    rnd = random.Random(11)
    some = lambda signs, n: "".join(rnd.choices(signs, k=n))
    digits = lambda *sizes: [some("0123456789", n) for n in sizes]
    hexes = lambda *sizes: [some("0123456789abcdef", n) for n in sizes]
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: some(letters, rnd.randint(4, 9))
    day = lambda: f"{rnd.randint(1990, 2039)}-{rnd.randint(1, 12):02}-{rnd.randint(1, 28):02}"
    plain, password = ["it was ", "and then ", "so, ", "", "wrote ", "see ", "(", "done. "], ["password: ", "password is ", "passwd=", 'pwd = "', "Secret: "]
    sorts = [
        (1, [*plain, "card ", "my card is "], lambda: rnd.choice([" ", "-", "", "  "]).join(digits(4, 4, 4, 4))),
        (1, [*plain, "call ", "phone: "], lambda: rnd.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(*digits(3, 3, 4))),
        (1, [*plain, "SSN ", "social security number: "], lambda: "-".join(digits(3, 2, 4))),
        (1, [*plain, 'token = "', "the key is "], lambda: some(letters + letters.upper() + "0123456789", rnd.randint(18, 44))),
        (1, ['token = "', "secret: ", "the key is "], lambda: hexes(rnd.choice([32, 40]))[0]),
        (1, password, lambda: word() + some("0123456789!$%&", rnd.randint(1, 4))),
        (1, [*plain, "IBAN ", "pay to "], lambda: some(letters.upper(), 2) + rnd.choice([" ", ""]).join(digits(2, 4, 4, 4, 4, 2))),
        (1, [*plain, "host ", "from "], lambda: rnd.choice([":".join(hexes(*[4] * 8)), "::".join(hexes(4, rnd.randint(1, 4))), ":".join(hexes(4, 4, 3)) + "::" + hexes(2)[0]])),
        (1, [*plain, "lives at ", "send it to "], lambda: rnd.choice([f"{rnd.randint(1, 9999)} {word().title()} {rnd.choice(['Street', 'Road', 'Ave', 'Lane'])}", f"{word().title()}straße {rnd.randint(1, 200)}"])),
        (0, password, lambda: rnd.choice(["required", "wrong", "needed", "missing", "never", "optional", "kept", "changed", "stored", "hidden"])),
        (0, plain, lambda: f"{rnd.randint(0, 23):02}:{rnd.randint(0, 59):02}:{rnd.randint(0, 59):02}"),
        (0, plain, lambda: f"{day()} {rnd.randint(0, 23):02}"),
        (0, plain, lambda: day().replace("-", "") + f"{rnd.randint(0, 23):02}{rnd.randint(0, 59):02}{rnd.randint(0, 59):02}"),
        (0, plain, lambda: f"{day()}{rnd.choice(['', 'T12', 'T07'])}"),
        (0, plain, lambda: "-".join(hexes(8, 4, 4, 4, 12))),
        (0, [*plain, "commit "], lambda: hexes(rnd.choice([32, 40, 64]))[0]),
        (0, ["order ", "invoice no. ", "ticket #", "tracking number "], lambda: digits(rnd.randint(9, 18))[0]),
        (0, plain, lambda: rnd.choice("-_").join([word(), *digits(rnd.randint(1, 4)), word()])),
        (0, plain, lambda: some(letters, rnd.randint(20, 30))),
    ]
    return json.dumps([{"given": label, "_text": f"{rnd.choice(before)}{value()} and"} for label, before, value in sorts for _ in range(40)])


def _examples(spark: SparkSession) -> DataFrame:
    """The candidates of the made-up sentences with their features; their rows have negative numbers."""
    sentences = spark.range(1).select(F.posexplode(F.from_json(F.lit(_made_up()), "array<struct<given: double, _text: string>>")))
    texts = sentences.select((-1 - F.col("pos")).cast("bigint").alias("row"), "col.*")
    for name, pattern in CANDIDATES.items():
        texts = _with_spans(texts, name, pattern)
    return _features(texts.select("row", "given", F.inline(F.concat(*CANDIDATES)))).withColumn("label", F.col("given"))


def training_rows(candidates: DataFrame, label_weight: float = LABEL_WEIGHT) -> DataFrame:
    """All labelled rows and the made-up examples: each different row once, with the weight of all that equal it.

    A corpus repeats its formats, so there are far fewer different rows than candidates.
    The rows of one label weigh at most about ``label_weight`` together, so the rarer one
    and the examples are learned as well.  A quarter of the rows is marked as held out.
    """
    columns = ["row", "start", "label", *FEATURES]
    labelled = candidates.where("label IS NOT NULL").select(columns).unionByName(_examples(candidates.sparkSession).select(columns))
    counts = dict(labelled.groupBy("label").count().collect())
    of_label = F.when(F.col("label") == 1, min(1.0, label_weight / counts[1.0])).otherwise(min(1.0, label_weight / counts[0.0]))
    weight = F.when(F.col("row") < 0, EXAMPLE_WEIGHT).otherwise(of_label)
    held_out = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(4)) == 0
    return labelled.groupBy("label", *FEATURES, held_out.alias("held_out")).agg(F.sum(weight).alias("weight"))


def train(candidates: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, float]:
    """(trees, threshold) from all labelled rows and the made-up examples; the held-out ones only set the threshold."""
    rows = saved(training_rows(candidates).sortWithinPartitions("held_out", "label", *FEATURES), "candidates")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    fitting = assembled.where("NOT held_out")
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(fitting)
    scores = model.transform(assembled.where("held_out")).groupBy(F.round(vector_to_array("probability")[1], 2).alias("score")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    threshold, right, n = 1.0, 0.0, 0
    for row in sorted(scores.collect(), key=lambda r: -r.score):
        right, n = right + row.right, n + row.n
        if right >= precision * n and row.score >= 0.5:
            threshold = row.score
    return model, threshold


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, base, added) for every row: arrays of start, kind, end.

    Positions count characters from 0, ends are exclusive, and ``kind`` is a place
    in ``KINDS``.  ``base`` holds what the exact patterns find, ``added`` the
    candidates that the trees accept and that no base span touches; they may
    overlap each other.  Both are in text order.  A null text counts as empty.
    """
    texts = documents.select(F.col(doc_id), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    for name, pattern in {**BASE, **CANDIDATES}.items():
        texts = _with_spans(texts, name, pattern)
    base = F.array_sort(F.concat(*map(_valid, BASE)))
    found = saved(texts.select(doc_id, base.alias("base"), F.concat(*CANDIDATES).alias("candidates")).withColumn("row", F.monotonically_increasing_id()), "spans")
    candidates = _features(found.select("row", "base", F.inline("candidates")))
    model, threshold = train(candidates)
    free = ~F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    judged = candidates.where(free)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged))
    accepted = scored.where(F.round(vector_to_array("probability")[1], 2) >= threshold)
    added = accepted.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return found.join(added, "row", "left").select(doc_id, "base", F.coalesce("added", none).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(read(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: (k == KINDS.index(name)).cast("int")), 0)).cast("bigint").alias(f"n_{name}") for name in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
