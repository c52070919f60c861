"""Find credentials in text, with a random forest that removes false positives.

Every run of 16 or more key characters with a digit is a candidate, and so is any
value, however short, that is assigned to a credential's name: quoted, in a URL or
an environment file, or alone on a line of YAML.  A random forest judges it by its length, the changes between its character classes, how
much of it dictionary words cover, whether it is part of a path, and the words
before it.  The forest is fitted on labelled findings and then written out as a
column expression, so the scan is a single pass without any shuffle.

Labelled findings are a table of (secret, before, label).  Where no reviewed
table is at hand, two sources replace it (:func:`findings_for`).  :func:`likely_findings`
labels a bounded sample of the documents' own candidates: values assigned to a
credential's name are secrets, all others are not.  A corpus may hold keys of one form
only, so :func:`invented_findings` adds made-up keys, passwords, hashes, ids and paths of
many lengths and alphabets, each in several places.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import materialize
from .batches import free_name
from .trees import Node, read_tree, tree_column

KEY = (r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{16,}"
       r"(?:={1,2}(?![A-Za-z0-9+/_=\-\"'`$]))?")
# Names whose values are secrets whatever they look like; "author" and "tokenizer" are none.
NAME = (r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|credentials?|api.?key|access.?key|private.?key|secret.?key"
        r"|auth|authorization)(?:[_\-]?[0-9]{1,3})?[\"'`]?")
# Calls, references to variables and words that stand for no value.
NO_VALUE = r"(?!\$[{(A-Z]|[<{\[(=]|[\w.]{1,64}\(|(?i:true|false|null|none|nil|undefined|yes|no)\b)"
ASSIGNED_VALUE = (
    r"(?<=[=:\s\"'`])(?<=[=:]\s{0,4}[\"'`]?)(?:"
    r"(?<=" + NAME + r"\s{0,4}[=:]\s{0,4}[\"'`])[^\"'`\s][^\"'`\n]*(?=[\"'`])"
    r"|(?<=" + NAME + r"[ \t]{0,4}=[ \t]{0,4})" + NO_VALUE + r"[^\s\"'`&]*[^\s\"'`&,;.)\]}>]"
    r"|(?<=(?:^|\n)[ \t\-]{0,16}[\w.\-]{0,24}" + NAME + r":[ \t]{1,4})" + NO_VALUE + r"[^\s\"'`]+(?=[ \t\r]*(?:\n|\z|#)))")
CANDIDATE = ASSIGNED_VALUE + "|" + KEY
CREDENTIAL = r"(?i)(token|secret|passw|passphrase|pwd|credential|api.?key|access.?key|private.?key|auth|bearer)"
DIGEST = r"(?i)(sha|md5|commit|checksum|digest|etag|uuid|revision|integrity)"
ASSIGNED = r"[=:]\s*[\"'`]?$"
CREDENTIAL_ASSIGNMENT = NAME + r"\s*[=:]\s*[\"'`]?$|" + CREDENTIAL + r"[A-Za-z_\-]*\s*[=:]\s*[\"'`]$"
# Words that make up names, paths and placeholders rather than keys.
DICTIONARY = ("example", "sample", "test", "dummy", "your", "here", "change", "placeholder", "image", "file",
              "static", "assets", "content", "index", "page", "user", "name", "data", "version", "release",
              "the", "and", "for", "with", "tion", "ment", "ing", "http", "www", "com")
CONTEXT_CHARS = 48
MARK = "\x01"
# Shorter secrets may be ordinary words, and are replaced only where they are assigned.
LONG_SECRET = 16
# Findings that the forest is fitted on: at most about so many secrets, and so many others.
SAMPLE_SECRETS, SAMPLE_FINDINGS = 10_000, 20_000
TREES, DEPTH = 20, 7
FEATURES = ("length", "changes", "digits", "capitals", "dictionary", "hexadecimal", "prefixed", "path", "credential",
            "digest", "assigned")
# What the keys of large services begin with.
KEY_PREFIX = r"^(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk[_\-]|pk_live_|rk_live_|xox[abprs]-|npm_|eyJ)"
# Places and values of invented findings; all values are made up from the rules below.
NAMES = ("token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "access_key", "SECRET_ACCESS_KEY", "auth_token",
         "client_secret", "private_key", "credential", "API_TOKEN", "DB_PASSWORD")
ASSIGNMENTS = ("{}=", "{} = \"", "{}: ", "\"{}\": \"", "export {}='", "?{}=", "&{}=", "set {} = \"")
BEARERS = ("Authorization: Bearer ", "-H \"Authorization: Bearer ", "auth bearer ", "Authorization: token ")
DIGESTS = ("commit ", "see commit ", "sha1: ", "sha256:", "md5: ", "checksum = \"", "etag: \"", "revision = \"", "digest=",
           "\"integrity\": \"", "uuid: ", "reverted in ", "merge of ", "")
PLACES = ("order ", "ref: ", "call ", "card ", "id = \"", "id=", "see ", "request ", "https://www.", "src=\"/", "in /", "the ", "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def candidates(text: Column) -> Column:
    """Every occurrence of a candidate in the text, with the characters before it on its line."""
    # One pass of the pattern marks the candidates, which are then every second piece between marks.
    marked = F.regexp_replace(F.translate(text, MARK, " "), f"({CANDIDATE})", f"{MARK}$1{MARK}")

    def piece(pieces: Column, i: Column) -> Column:
        return F.when(i >= 0, F.get(pieces, i)).otherwise("")

    # What lies before a candidate may itself end in one, such as a long name.
    return _once(F.split(marked, MARK), lambda pieces: F.filter(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.struct(
        p.alias("secret"), F.right(F.substring_index(F.concat(piece(pieces, i - 3), piece(pieces, i - 2), piece(pieces, i - 1)), "\n", -1),
                                   F.lit(CONTEXT_CHARS)).alias("before")))), lambda c: c.isNotNull()))


def _features(found: Column) -> Column:
    secret, before = found["secret"], found["before"]
    size = F.length(secret)

    def without(pattern: str) -> Column:
        return size - F.length(F.regexp_replace(secret, pattern, ""))

    changes = F.length(F.regexp_replace(secret, r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])", " ")) - size
    values = (size, changes / size, without("[0-9]") / size, without("[A-Z]") / size,
              without("(?i)" + "|".join(DICTIONARY)) / size,
              secret.rlike(r"^(?:[0-9a-f]+|[0-9A-F]+|[0-9a-f]{8}(?:-[0-9a-f]+)+)$").cast("double"),
              secret.rlike(KEY_PREFIX).cast("double"),
              (before.rlike(r"[/\\.]$") | secret.rlike("/.*/")).cast("double"), before.rlike(CREDENTIAL).cast("double"),
              before.rlike(DIGEST).cast("double"), before.rlike(ASSIGNED).cast("double"))
    return F.struct(*[F.coalesce(v.cast("double"), F.lit(0.0)).alias(n) for n, v in zip(FEATURES, values, strict=True)])


def likely_findings(documents: DataFrame, text_col: str = "text", limit: int = SAMPLE_FINDINGS,
                    secrets: int = SAMPLE_SECRETS) -> DataFrame:
    """The documents' different candidates with labels from their context, chosen by hash.

    About ``secrets`` of those labelled as secrets and ``limit`` of the others are
    chosen, or all if there are fewer, so rare secrets are in the sample of any corpus.
    """
    found = materialize(documents.select(F.explode_outer(candidates(F.col(text_col))).alias("f")).where(F.col("f").isNotNull())
                        .select("f.secret", "f.before").distinct()
                        .withColumn("label", F.col("before").rlike(CREDENTIAL_ASSIGNMENT).cast("int")), "candidates")
    counts = dict(found.groupBy("label").count().collect())
    one_in = F.when(F.col("label") == 1, max(1, math.ceil(counts.get(1, 0) / secrets))).otherwise(
        max(1, math.ceil(counts.get(0, 0) / limit)))
    return found.where(F.pmod(F.xxhash64("secret", "before"), one_in) == 0)


def invented_findings(spark: SparkSession, count: int = 6000, seed: int = 7) -> DataFrame:
    """Made-up findings, half of them secrets, the same for the same seed."""
    rng = random.Random(seed)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def drawn(letters: str, size: int) -> str:
        return "".join(rng.choices(letters, k=size))

    def hexadecimal() -> str:
        return drawn(digits + "abcdef", rng.choice((20, 24, 32, 40, 64)))

    def password() -> str:
        word = drawn("aeiou", 1) + drawn(lower, rng.randrange(3, 9))
        return rng.choice((word, word.capitalize())) + drawn(digits + "!$#", rng.randrange(5))

    def key() -> str:
        return drawn(lower + digits + rng.choice(("", upper, upper + "+/_-")), rng.choice((16, 20, 24, 32, 40, 48, 64)))

    def service_key() -> str:
        return rng.choice(("AKIA" + drawn(upper + digits, 16), "ghp_" + drawn(lower + upper + digits, 36),
                           "sk_live_" + drawn(lower + upper + digits, 24), "AIza" + drawn(lower + upper + digits, 35)))

    def identifier() -> str:
        return rng.choice((drawn(digits, rng.randrange(16, 24)), "-".join(drawn(digits + "abcdef", n) for n in (8, 4, 4, 4, 12)),
                           "-".join(drawn(digits, 4) for _ in range(4))))

    def path() -> str:
        parts = [rng.choice(DICTIONARY) + rng.choice(("", drawn(digits, 2))) for _ in range(rng.randrange(3, 7))]
        return rng.choice("/-_").join(parts) + drawn(digits, 2)

    rows = []
    for i in range(count):
        assigned = rng.choice(ASSIGNMENTS).format(rng.choice(NAMES))
        rows.append(rng.choice((
            (password(), assigned, 1), (key(), assigned, 1), (hexadecimal(), assigned, 1),
            (rng.choice((key, hexadecimal))(), rng.choice(BEARERS), 1), (service_key(), rng.choice((assigned, *PLACES)), 1))
            if i % 2 else (
            (hexadecimal(), rng.choice(DIGESTS), 0), (hexadecimal(), rng.choice(DIGESTS), 0), (key(), rng.choice(DIGESTS), 0),
            (identifier(), rng.choice(PLACES), 0), (path(), rng.choice(PLACES), 0))))
    return spark.createDataFrame(rows, "secret string, before string, label int")


def findings_for(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Findings to fit a forest for these documents: likely ones of their own, and invented ones."""
    return likely_findings(documents, text_col).unionByName(invented_findings(documents.sparkSession))


def fit(findings: DataFrame, trees: int = TREES, depth: int = DEPTH) -> list[Node]:
    """Fit the forest; with labels of one kind only, or none, it is a single leaf.

    Findings without a label or a value are left out.
    """
    spark = findings.sparkSession
    rows = (findings.where("label is not null and secret is not null")
            .select(_features(F.struct("secret", F.coalesce("before", F.lit("")).alias("before"))).alias("f"),
                    F.col("label").cast("double").alias("label")).select("f.*", "label")).toPandas()
    if rows["label"].nunique() < 2:
        return [Node(value=float(rows["label"].max()) if len(rows) else 0.0)]
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.createDataFrame(rows))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(table)
    return [read_tree(t._java_obj.rootNode(), share_of_class=1) for t in model.trees]


def _probability(features: Column, forest: list[Node]) -> Column:
    values = [features[name] for name in FEATURES]
    return sum((tree_column(t, values) for t in forest), F.lit(0.0)) / len(forest)


def verdicts(findings: DataFrame, forest: list[Node], least: float = 0.5) -> DataFrame:
    """``findings`` (secret, before, ...) with ``is_secret``, for comparison with reviewed labels."""
    described = findings.withColumn("is_secret", _features(F.struct("secret", "before")))
    return described.withColumn("is_secret", _probability(F.col("is_secret"), forest) >= least)


def scored(text: Column, forest: list[Node]) -> Column:
    """Every occurrence of the text's candidates as an array of (secret, probability, before)."""
    def vote(f: Column) -> Column:
        return F.struct(f["found"]["secret"].alias("secret"), _probability(f["features"], forest).alias("probability"),
                        f["found"]["before"].alias("before"))

    described = F.transform(candidates(text), lambda c: F.struct(c.alias("found"), _features(c).alias("features")))
    return F.transform(described, vote)


def scan(documents: DataFrame, forest: list[Node], id_col: str = "doc_id", text_col: str = "text",
         least: float = 0.5) -> DataFrame:
    """One row per document and different candidate: id, secret, before, probability, is_secret.

    A candidate that occurs more than once is judged at each place, and the most
    suspicious one counts.  Texts without a candidate, empty ones and NULL give no row.
    """
    last = _once(F.sort_array(scored(F.col(text_col), forest)), lambda found: F.filter(
        found, lambda f, i: ~f["secret"].eqNullSafe(F.get(found, i + 1)["secret"])))
    return (documents.select(F.col(id_col).alias("id"), F.explode_outer(last).alias("f")).where(F.col("f").isNotNull())
            .select("id", "f.secret", "f.before", "f.probability").withColumn("is_secret", F.col("probability") >= least))


def _without(text: Column, secret: Column, mark: str) -> Column:
    quoted = F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    assigned = F.concat(F.lit(r"([=:]\s{0,4}[\"'`]?)\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))
    escaped = mark.replace("\\", r"\\").replace("$", r"\$")
    return F.when(F.length(secret) >= LONG_SECRET, F.replace(text, secret, F.lit(mark))).otherwise(
        F.regexp_replace(text, assigned, F.lit("$1" + escaped)))


def redact(documents: DataFrame, forest: list[Node], text_col: str = "text", least: float = 0.5,
           mark: str = "[secret]") -> DataFrame:
    """All documents, with their secrets replaced; other columns stay as they are.

    Secrets of at least LONG_SECRET characters go wherever they occur, shorter ones where they are assigned.
    """
    found = free_name(documents, "secrets")
    secrets = F.array_distinct(F.transform(
        F.filter(scored(F.col(text_col), forest), lambda f: f["probability"] >= least), lambda f: f["secret"]))
    # Longer secrets first, as one may be part of another.
    ordered = F.array_sort(secrets, lambda a, b: F.length(b) - F.length(a))
    return (documents.withColumn(found, ordered)
            .withColumn(text_col, F.when(F.size(found) > 0, F.aggregate(
                found, F.col(text_col), lambda text, s: _without(text, s, mark))).otherwise(F.col(text_col)))
            .select(documents.columns))
