"""Secrets in texts, told from look-alikes by a random forest.

Candidates are long unbroken strings, and shorter or wider ones assigned to
the name of a credential.  Most are no secrets: digests, ids, placeholders,
long words, code.  A random forest trained on labelled findings decides by length, changes between kinds of characters, how much of the
string common words cover, the source it comes from and the words before it.

The trees become one SQL expression, so extraction, scoring and redaction
run row by row inside Spark, without a join or shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LONG = r"[A-Za-z0-9+/_\-]{20,}={0,2}"
# The name of a credential and an assignment, with quotes around either side.
_ASSIGNED = (r"(?i:token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth)[\w. \-]{0,16}[\\\"'`\]]{0,3}"
             r"\s{0,3}(?::=|=>|==?|:)\s{0,3}[\\\"'`]{0,2}(?i:bearer\s|basic\s)?")
# What is assigned: eight characters or more up to white space, a quote or the next assignment, without closing punctuation.
_VALUE = r"(?:(?![&;,?({\[|][\w.\-]{1,40}[=:])[^\s\"'`<>]){8,}(?<![&;,.:)\]}\\])"
_SECRET = rf"(?<=[=:>\s\"'`])(?<=[=:>]\s{{0,3}}[\\\"'`]{{0,2}}|(?i:bearer|basic)\s)(?<={_ASSIGNED}){_VALUE}|{_LONG}"
# The end of the text before a candidate: up to two words, then an opening quote or assignment.
_BEFORE = r"(?:[^\s]{1,24}\s{1,3}){0,2}(?:[A-Za-z0-9_.\-]{1,24}[=:])?[\"'(=:\[]{0,2}\z"

# Words that name credentials, and words that name other long strings or samples.
_CREDENTIAL = r"(?i)token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
_HARMLESS = r"(?i)sha\d*|md5|digest|checksum|commit|hash|uuid|guid|revision|build|etag|example|sample|dummy|changeme|your"
_TEST_SOURCE = r"(?i)test|example|sample|fixture|mock|demo|docs?\b"
# Variables, calls, attributes and addresses that stand where a value could.
_CODE = r"^\$[{(A-Z_]|^%\(|^\{|\w\(|\w\[|://|^[A-Za-z_]+(?:(?:\.|::|->)[A-Za-z_]+)+$"
# Frequent letter groups of everyday words.
_WORDS = (r"(?i)the|and|ing|ion|ent|tion|for|ter|est|ers|ati|ate|all|ver|her|con|res|com|pro|sta|ment|able|key|your|"
          r"here|user|name|test|data|file|page|item|ein|ich|sch|der|ung|que|les|ado|cion|mente")


def _features(found: Column, source: Column) -> dict[str, Column]:
    """Numbers that describe a finding: ``found`` has the candidate and the
    words before it."""
    text, before = found["secret"], found["before"]
    size = F.length(text)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    return {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "transitions": share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]"),
        "separators": share(r"[/_\-]"),
        "symbols": share(r"[^A-Za-z0-9/_\-]"),
        "code": text.rlike(_CODE).cast("double"),
        "dictionary": 1 - F.length(F.regexp_replace(text, _WORDS, "")) / size,
        "credential": before.rlike(_CREDENTIAL).cast("double"),
        "harmless": (before.rlike(_HARMLESS) | text.rlike(_HARMLESS)).cast("double"),
        "assigned": before.rlike(r"[=:]>?\s*[\"']?$").cast("double"),
        "test_source": F.coalesce(source.rlike(_TEST_SOURCE), F.lit(False)).cast("double"),
    }


def labelled_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """A labelled training set (before, secret, source, label), made up by
    rule: random keys and passwords in assignments to credentials, and digests,
    ids, placeholders, words and code where such things stand."""
    pick = lambda words, salt: F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(words))) + 1).cast("int"))
    hexa = F.sha2(F.concat(F.lit("finding"), F.col("id").cast("string")), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(hexa)), "=", "")
    length = (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(40)) + 24).cast("int")
    key = F.when(F.col("id") % 3 == 0, F.substring(hexa, F.lit(1), length)).otherwise(F.substring(mixed, F.lit(1), length))
    uuid = F.regexp_replace(F.substring(hexa, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    word = F.concat(*[pick(["schein", "lichkeit", "ational", "ement", "heit", "ingly", "cion", "keiten", "under", "ation"], s) for s in range(2, 6)])
    short = F.substring(mixed, F.lit(1), (F.pmod(F.xxhash64("id", F.lit(20)), F.lit(11)) + 8).cast("int"))
    symbol = lambda salt: pick(["!", "@", "$", ".", "#", "%", "*", "-", "_", "&", ""], salt)
    name = F.concat(pick(["password", "DB_PASSWORD", "token", "secret", "pwd", "api_key", "auth_token", "passwd"], 21), pick([' = "', "=", ": ", " = ", ': "', "='", " => '"], 22))
    memorable = F.concat(pick(["Falcon", "blue", "winter", "Tr0ub", "dragon", "P@ss", "maria", "Sommer", "s3cure", "lluvia", "hunter", "Kaffee"], 23), symbol(24),
                         pick(["tiger", "Word", "stone", "m0nd", "", "", "River", "x9", "katze"], 25), pick(["2024", "77", "123", "1987", "4", "08"], 26), symbol(27), F.substring(hexa, 1, 2))
    plain = F.concat(pick(["required", "optional", "undefined", "mandatory", "forgotten", "something", "mindestens", "erforderlich", "siguiente", "disabled", "unlimited", "Authentication"], 28),
                     pick(["", "", "/", "-", "_"], 29), pick(["", "", "field", "string", "value", "Wort", "number"], 30))
    code = F.concat(pick(["os.environ.", "self.", "config.", "${", "settings.", "get_", "request.form[", "https://login.", "$", "process.env."], 31),
                    pick(["password", "PASSWORD", "secret_key", "token_value", "credentials"], 32), pick(["", "()", "}", "]", ".get(name)", ""], 33))
    lines = [
        (1, name, F.concat(F.substring(short, 1, 4), symbol(34), F.substring(short, 5, 20))),
        (1, name, memorable),
        (0, name, plain),
        (0, name, code),
        (1, F.concat(pick(["token", "secret", "password", "api_key", "access_key", "client secret", "auth token", "private_key"], 7),
                     pick([' = "', "=", ": ", " = ", ': "', "='"], 8)), key),
        (1, F.concat(pick(["set the", "use this", "Authorization: Bearer", "my password", "the api key"], 9), F.lit(" ")), key),
        (0, F.concat(pick(["commit ", "sha256 ", "md5: ", "digest = ", "checksum=", 'build: "', "etag: ", "revision "], 10)), hexa),
        (0, F.concat(pick(["id = ", "uuid: ", "order ", "see ", "request "], 11)), uuid),
        (0, F.concat(pick(["token = ", "password: ", 'api_key = "'], 12)),
         F.concat(pick(["your_", "example_", "sample-", "dummy_", "changeme_"], 13), pick(["api_key_goes_here", "secret_token_value", "password_for_tests"], 14))),
        (0, pick(["the ", "und der ", "of the ", "para la ", "", "in "], 15), word),
        (0, pick(["see ", "open ", "src = ", "path: "], 16), F.concat(F.lit("static/"), word, F.lit("/page-2024/item_7"))),
    ]
    kind = F.col("id") % len(lines)
    case = lambda values: F.coalesce(*[F.when(kind == i, v) for i, v in enumerate(values)])
    return spark.range(rows).select(
        case([b for _, b, _ in lines]).alias("before"), case([s for *_, s in lines]).alias("secret"),
        pick(["src1", "web", "app/config", "tests/data", "docs"], 17).alias("source"),
        case([F.lit(label) for label, *_ in lines]).cast("double").alias("label"))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """A forest from ``findings(before, secret, source, label)``.  Rows with a
    null secret or label are left out; other nulls count as empty."""
    known = findings.where("secret is not null and label is not null")
    found = F.struct("secret", F.coalesce("before", F.lit("")).alias("before"))
    features = _features(found, F.coalesce("source", F.lit("")))
    table = known.select(F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in features.items()])
    table = VectorAssembler(inputCols=list(features), outputCol="features").transform(table)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(table)


def _tree(lines: Iterator[str], features: list[Column]) -> Column:
    """One tree of the model's description as nested conditions."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split()[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= ([-\d.E]+)\)", line).groups()
    yes = _tree(lines, features)
    next(lines)  # the Else line repeats the condition
    return F.when(features[int(feature)] <= float(limit), yes).otherwise(_tree(lines, features))


def _votes(model: RandomForestClassificationModel, features: list[Column]) -> Column:
    """Share of the trees that call a finding a secret."""
    trees = re.split(r"\n\s*Tree \d+ \(weight [\d.]+\):\n", model.toDebugString)[1:]
    return sum((_tree(iter(t.splitlines()), features) for t in trees), F.lit(0.0)) / len(trees)


def _masked(secret: Column) -> Column:
    return F.concat(F.substring(secret, 1, 4), F.lit("..."))


def _before(parts: Column, i: Column) -> Column:
    """The words before candidate ``i`` of a line.  Candidates among them are
    masked: they are findings of their own."""
    earlier = [F.coalesce(F.concat(F.substring(part["gap"], -90, 90), _masked(part["secret"])), F.lit(""))
               for part in (F.get(parts, i - 2), F.get(parts, i - 1))]
    return F.regexp_extract(F.substring(F.concat(*earlier, F.substring(F.get(parts, i)["gap"], -90, 90)), -90, 90), _BEFORE, 0)


def _pieces(line: Column, source: Column, model: RandomForestClassificationModel) -> Column:
    """A line in pieces: each candidate with its score, the words before it and
    the text since the one before; the text after the last has no candidate."""
    parts = F.arrays_zip(F.split(line, _SECRET).alias("gap"), F.regexp_extract_all(line, F.lit(_SECRET), F.lit(0)).alias("secret"))
    # Lambdas bind what they read once: the line's parts, then each candidate's numbers, which the trees read by name.
    split = F.flatten(F.transform(F.array(parts), lambda own: F.transform(
        own, lambda part, i: F.struct(part["gap"].alias("gap"), part["secret"].alias("secret"), _before(own, i).alias("before")))))
    measured = F.transform(split, lambda f: F.struct(f["gap"].alias("gap"), f["secret"].alias("secret"), f["before"].alias("before"),
                                                     *[c.alias(n) for n, c in _features(f, source).items()]))
    names = list(_features(F.struct(F.lit("").alias("secret"), F.lit("").alias("before")), source))
    return F.transform(measured, lambda f: F.struct(f["gap"].alias("gap"), f["secret"].alias("secret"), f["before"].alias("before"),
                                                    F.when(f["secret"].isNotNull(), _votes(model, [f[n] for n in names])).alias("score")))


def _findings(text: Column, source: Column, model: RandomForestClassificationModel) -> Column:
    """All candidates of a text with their scores, in text order."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_SECRET))
    return F.filter(F.flatten(F.transform(lines, lambda line: _pieces(line, source, model))), lambda part: part["secret"].isNotNull())


def _source(docs: DataFrame) -> Column:
    return F.col("source") if "source" in docs.columns else F.lit(None).cast("string")


def list_findings(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs(doc_id, text[, source])``: doc_id, finding
    (its number in the text), before (the words before it, candidates among
    them masked), masked (first four characters), secret_sha256, length, score and is_secret.  The secret
    itself is not returned.

    Null and empty texts have no findings; a secret that occurs twice is two
    findings, repeated rows repeat theirs, and a null source counts as unknown."""
    rows = docs.select("doc_id", F.posexplode(_findings(F.col("text"), _source(docs), model)).alias("finding", "f"))
    secret = F.col("f")["secret"]
    return rows.select("doc_id", "finding", F.trim(F.col("f")["before"]).alias("before"),
                       _masked(secret).alias("masked"),
                       F.sha2(secret.cast("binary"), 256).alias("secret_sha256"), F.length(secret).alias("length"),
                       F.col("f")["score"].alias("score"), (F.col("f")["score"] >= threshold).alias("is_secret"))


def redact_secrets(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5,
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` where it
    stands and wherever it is repeated as a whole word, and ``n_chars``, where
    there is such a column, counted anew for changed texts.  All other text,
    all rows and all columns stay as they are; null and empty texts too."""
    plain = lambda line: F.array(F.struct(line.alias("gap"), F.lit(None).cast("string").alias("secret"), F.lit("").alias("before"),
                                          F.lit(None).cast("double").alias("score")))
    lines = F.transform(F.split("text", "\n"), lambda line: F.when(line.rlike(_SECRET), _pieces(line, _source(docs), model)).otherwise(plain(line)))
    is_secret = lambda part: F.coalesce(part["score"] >= threshold, F.lit(False))
    clean = lambda line: F.array_join(F.transform(line, lambda part: F.concat(part["gap"], F.when(
        is_secret(part), F.lit(mark)).otherwise(F.coalesce(part["secret"], F.lit(""))))), "")
    # An array of one element binds what is used more than once.
    once = F.transform(F.array(lines), lambda own: F.struct(
        F.array_join(F.transform(own, clean), "\n").alias("text"),
        F.array_distinct(F.transform(F.filter(F.flatten(own), is_secret), lambda part: part["secret"])).alias("secrets")))
    word = lambda secret: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    plain_mark = mark.replace("\\", r"\\").replace("$", r"\$")
    repeats = F.transform(once, lambda t: F.aggregate(F.filter(t["secrets"], lambda secret: t["text"].contains(secret)), t["text"],
                                                      lambda text, secret: F.regexp_replace(text, word(secret), F.lit(plain_mark))))
    out = docs.withColumn("text", F.when(F.col("text").rlike(_SECRET), F.get(repeats, F.lit(0))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").contains(mark), F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return out
