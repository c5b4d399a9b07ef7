"""Find credentials in text; a random forest removes the false positives.

Candidates are long words with a digit, and whatever is assigned to the name
of a credential, such as a password or a passphrase.  The forest judges each by its
length, its changes between letters and digits, how much of it common words
cover, the path it was found at and the words before it.  It is trained
from labelled findings; ``example_findings`` makes a set of them by rule.
Everything runs as Spark SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that identifiers, paths and prose are made of.
COMMON = ("about|account|address|after|admin|application|archive|backup|before|build|cache|client|common|config|"
          "connect|content|control|create|data|date|default|delete|detail|document|email|error|event|example|"
          "field|file|folder|format|from|function|handler|header|hello|home|http|image|index|info|input|item|"
          "level|library|list|local|mail|main|manager|message|method|model|module|name|number|object|option|"
          "order|output|package|page|param|parse|path|picture|product|project|public|query|record|release|"
          "report|request|response|result|return|sample|script|search|select|server|service|session|setting|"
          "source|start|state|static|status|stream|string|system|table|target|task|test|text|that|this|time|"
          "update|upload|user|value|version|video|view|window|with|world|www|com|org|net")
#: Names of credentials, as written before their values.
NAMED = "secret|token|passw|passphrase|pwd|api.?key|access.?key|auth|credential|private|bearer|key"
#: What marks a value or a path as an example.
EXAMPLE = "example|sample|dummy|placeholder|change.?me|your|fixture|mock|xxxx|test"

#: Stands around each candidate while a text is cut up.
_MARK = "\x01"
#: What a credential's name is given, quoted or not; or a long word with a digit, from where its run of characters starts.
#: The first digit lies within 1,000 characters, so a line of any length is read in one pass.
_CANDIDATE = (r"(?<![\w.-])([\w.-]{0,40}?(?i:" + NAMED + r")[\w.-]{0,40}[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
              r"((?<=\")[^\"\n]{4,}(?=\")|(?<=')[^'\n]{4,}(?=')|[^\s\"'`,;&<>]{3,}[^\s\"'`,;&<>.:)\]}])"
              r"|(?<![A-Za-z0-9][+/_.@:-]{0,8})(?=[A-Za-z0-9])(?=[A-Za-z+/_.@:-]{0,1000}+[0-9])"
              r"([A-Za-z0-9][A-Za-z0-9+/_.@:-]{14,}[A-Za-z0-9+/_-])")
#: Words that made-up passwords and passphrases are put together from.
_NOUNS = ("Winter|Dragon|Orange|Silver|Monkey|Garden|Bridge|Flower|Rocket|Copper|Tiger|Planet|Castle|River|Butter|"
          "Candle|Forest|Guitar|Hammer|Island|Jungle|Kitten|Lemon|Mirror|Needle|Pepper|Rabbit|Saddle|Turtle|Violin")

_FEATURES = {
    "size": "double(length(value))",
    "changes": "regexp_count(value, '[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])') / length(value)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "other": "regexp_count(value, '[^A-Za-z0-9]') / length(value)",
    "variety": "size(array_distinct(split(lower(value), ''))) / least(length(value), 36)",
    "covered": f"1 - length(regexp_replace(lower(value), '{COMMON}', '')) / length(value)",
    "vowels": "regexp_count(lower(value), '[aeiou]') / length(value)",
    "named": f"double(lower(before) RLIKE '{NAMED}')",
    "assigned": "double(before RLIKE '[=:][ \"]*$')",
    "password": "double(lower(before) RLIKE '(passw|passphrase|pwd)[a-z_-]*[\" ]*[=:][ \"]*$')",
    "spaces": "regexp_count(value, ' ') / length(value)",
    "code": "double(value RLIKE '[(){}$<>*]|^[a-z_]+[.][a-z_]+')",
    "example": f"double(lower(concat_ws(' ', before, value)) RLIKE '{EXAMPLE}')",
    "path": f"double(lower(path) RLIKE '{EXAMPLE}|doc|readme')",
}


def example_findings(spark: SparkSession, per_kind: int = 300) -> DataFrame:
    """Labelled findings made by rule: ``value, before, path, label``.

    The values are invented: digests of running numbers in the shapes that
    credentials have, and in the shapes that are often mistaken for them.
    """
    def noun(k: int) -> str:
        return f"nouns[int(pmod(xxhash64(h, {k}), size(nouns)))]"

    def common(k: int) -> str:
        return f"common[int(pmod(xxhash64(h, {k}), size(common)))]"

    kinds = (
        (1, "substr(h, 1, 40)", "token ="), (1, "substr(h, 1, 32)", "api_key:"), (1, "b", "secret ="),
        (1, "concat('AKIA', upper(translate(substr(h, 1, 16), '0189', 'QXZW')))", "aws_access_key_id ="),
        (1, "concat('ghp_', substr(b, 1, 36))", "use"), (1, "concat('sk_live_', substr(b, 5, 24))", "and"),
        (1, "upper(substr(h, 1, 40))", "TOKEN ="), (1, "substr(b, 1, 28)", "password ="),
        (0, "substr(h, 1, 40)", "commit"), (0, "h", "sha256 checksum"), (0, "substr(n, 1, 16)", "and the"),
        (0, "substr(n, 1, 16)", "order number ="), (0, "regexp_replace(h, '^(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5')", "id ="),
        (0, "concat('user', id, '.name@mail.example.com')", "write to"), (0, "concat('192.168.', id % 250, '.', id % 241)", "from"),
        (0, "concat('https://www.example.org/page/', id)", "see"), (0, "concat('static/image/upload_file_', id)", "in"),
        (0, "concat('your_api_key_here_', id)", "api_key ="), (0, "repeat('x1', 12)", "token ="),
        (0, "concat('thingontheather', id % 10, 'tion')", "of the"), (0, "concat('2024-05-01T10:00:', id % 60, '.000Z')", "time ="),
        (1, f"concat({noun(1)}, 1950 + id % 83, '!')", "password ="), (1, f"concat(lower({noun(1)}), id % 97)", "passwd:"),
        (1, f"lower(concat({noun(1)}, {noun(2)}, {noun(3)}))", "passphrase ="), (1, "substr(b, 1, 10)", "DB_PASSWORD ="),
        (1, f"lower(concat_ws(' ', {noun(1)}, {noun(2)}, {noun(3)}, {noun(4)}))", "passphrase:"),
        (1, f"lower(concat({noun(1)}, {noun(2)}))", "password ="), (1, "translate(substr(b, 1, 14), '0123456789+/', 'gHjkMnpQrstV')", "secret ="),
        (0, common(1), "password:"), (0, common(1), "key ="), (0, f"concat({common(1)}, '_', {common(2)})", "token ="),
        (0, f"concat('get_', {common(1)}, '(')", "password ="), (0, f"concat(lower({noun(1)}), '_', lower({noun(2)}), '(')", "password ="),
        (0, f"concat('read', {noun(1)}, '(', {common(1)}, '(')", "secret ="), (0, f"concat_ws(' ', {common(1)}, {common(2)}, {common(3)})", "key:"),
        (0, f"concat('${{', upper({common(1)}), '}}')", "password ="), (0, "string(1000 + id % 997)", "key ="),
        (0, "array('None', 'null', 'true', 'false', 'required', 'string', 'optional', 'hidden')[int(pmod(xxhash64(h), 8))]", "password ="),
        (0, "repeat('*', int(6 + id % 5))", "password:"), (0, f"lower({noun(1)})", "key:"), (0, f"lower({noun(1)})", "token:"),
        (0, f"concat({common(1)}, '.', {common(2)}, '.', {common(3)})", "token ="), (0, f"concat({common(1)}, '.', {common(2)})", "password ="),
    )
    value = " ".join(f"WHEN {k} THEN {v}" for k, (_, v, _) in enumerate(kinds))
    before = " ".join(f"WHEN {k} THEN '{b}'" for k, (_, _, b) in enumerate(kinds))
    labels = ", ".join(str(y) for y, _, _ in kinds)
    return (spark.range(per_kind * len(kinds), numPartitions=1)
            .selectExpr("id", "sha2(string(id), 256) AS h", f"int(id % {len(kinds)}) AS kind")
            .selectExpr("*", "regexp_replace(base64(unhex(h)), '=', '') AS b", "string(abs(xxhash64(h))) AS n",
                        f"split('{_NOUNS}', '[|]') AS nouns", f"split('{COMMON}', '[|]') AS common")
            .selectExpr(f"CASE kind {value} END AS value",
                        f"concat(CASE kind {before} END, if(id % 3 = 0, ' \"', '')) AS before",
                        "if(id % 50 = 7, 'docs/readme', concat('src', id % 20)) AS path",
                        f"double(array({labels})[kind]) AS label"))


def train(findings: DataFrame, trees: int = 40, seed: int = 7) -> PipelineModel:
    """A forest over labelled findings ``value, before, path, label`` (1: a credential)."""
    rows = findings.selectExpr("label", *(f"{e} AS {n}" for n, e in _FEATURES.items()))
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed)]).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", threshold: float = 0.5) -> DataFrame:
    """The credentials in each document: ``doc_id, value, before, probability``.

    One row per occurrence of a candidate that the forest takes for a
    credential with at least ``threshold``.  ``before`` holds up to three
    words before it.  Null and empty texts have none; a null path counts as
    an unknown one.
    """
    text = F.regexp_replace(F.translate(text_col, _MARK, "\n"), _CANDIDATE, f"$1{_MARK}$2$3{_MARK}")
    parts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                        F.split(text, _MARK).alias("parts")).where("size(parts) > 1")
    # a candidate is every second part; what stands before it may hold others
    found = parts.select("doc_id", "path", F.explode(F.expr(
        "transform(sequence(1, size(parts) - 1, 2), i -> struct(parts[i] AS value, "
        "right(array_join(slice(parts, greatest(i - 5, 1), least(i, 6)), ''), 200) AS near))")).alias("c")).select(
        "doc_id", "path", "c.value", F.regexp_replace(F.regexp_extract("c.near", r"(?:\S+\s+){0,3}\S*$", 0), r"\s+", " ").alias("before"))
    features = found.selectExpr("doc_id", "value", "before", *(f"{e} AS {n}" for n, e in _FEATURES.items()))
    return (model.transform(features).withColumn("p", vector_to_array("probability")[1])
            .where(F.col("p") >= threshold)
            .select("doc_id", "value", "before", F.col("p").alias("probability")))


def redact(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           placeholder: str = "<secret>") -> DataFrame:
    """The documents with every found credential replaced, but not where it is a part of a longer word."""
    # longer ones first, for one may hold another
    found = secrets.groupBy("doc_id").agg(
        F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("n"), "value")))).alias("values"))
    escaped = F.transform("found.values", lambda s: F.regexp_replace(s["value"], r"(\p{Punct})", r"\\$1"))
    pattern = F.concat(F.lit("(?<![A-Za-z0-9])(?:"), F.array_join(escaped, "|"), F.lit(")(?![A-Za-z0-9])"))
    text = F.col(f"docs.{text_col}")
    clean = F.regexp_replace(text, pattern, F.lit(placeholder.replace("\\", r"\\").replace("$", r"\$")))
    return (docs.alias("docs").join(found.alias("found"), F.col(f"docs.{id_col}") == F.col("found.doc_id"), "left")
            .select(*(F.coalesce(clean, text).alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns)))
