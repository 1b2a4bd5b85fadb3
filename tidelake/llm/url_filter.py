"""Allowing and blocking pages by their URL.

Explicit rules for hosts and paths decide first.  All other URLs are judged by
a logistic regression on hashed character n-grams of host and path.  It is
trained from a small table of labelled URLs and generalises to spellings that
the table does not hold, such as ``best-casino77`` from ``casino``.

Everything here is DataFrame expressions and Spark's own learner; no Python
runs on the executors.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import checkpoint_root

#: Verdicts for hosts with their subdomains and paths that begin so; the longest rule that fits a URL decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

FEATURES = 1 << 14
GRAMS = (3, 4)

#: Words in the hosts and paths of unwanted sites, and of ordinary ones in several languages.
UNWANTED_WORDS = (
    "casino poker betting bets jackpot slots roulette lottery pills pharma viagra adult porn xxx sexcam escort nude "
    "spam ads adserver popup clickbait cheap discount-meds replica payday quick-loans free-gift free-win free-bets "
    "win-prize warez cracked keygen torrent").split()
ORDINARY_WORDS = (
    "news daily journal times press radio museum library archive university college school science research institute "
    "history garden kitchen recipes travel weather sports music theatre cinema books author reader letters language "
    "nation station region other mother weather earth north south health doctor hospital energy power water forest "
    "market finance bank insurance software engineering docs wiki forum community city council justice group source route tour around through "
    "zeitung schule wissenschaft geschichte garten reise wetter gesundheit verein stadt "
    "histoire jardin cuisine voyage sante ecole ville presse culture "
    "noticias escuela ciencia historia cocina viaje tiempo salud ciudad cultura").split()


def starter_labels(spark: SparkSession) -> DataFrame:
    """A small labelled table to begin with: ``url`` and ``unwanted`` (1 or 0).

    Both kinds have the same forms of host and path, so only the words differ.
    """
    forms = ("https://www.{}.com/en/{}", "http://{}-online.net/de/{}.html", "https://my-{}.org/fr/{}?page=2",
             "http://blog.{}.example.com/es/{}/", "https://m.the{}.example.net/en/{}", "https://example.org/{}/{}")
    rows = [(form.format(word, 97 * place % 9973), label)
            for label, words in ((1, UNWANTED_WORDS), (0, ORDINARY_WORDS))
            for place, word in enumerate(words) for form in forms]
    return spark.createDataFrame(rows, "url string, unwanted int")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path up to a query or fragment; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        on, slash, under = text.partition("/")
        fits = ((host == on) | host.endswith(f".{on}")) & path.startswith(slash + under)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column) -> Column:
    """All character n-grams; ``^`` and ``$`` mark where the host begins and ends."""
    def of_length(c: Column, n: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(c) - n, F.lit(0))),
                           lambda i: F.concat_ws("", *(F.get(c, i + j) for j in range(n))))

    def grams(c: Column) -> Column:
        return F.array_distinct(F.concat(*(of_length(c, n) for n in GRAMS)))

    # The array is made once, and each n-gram takes the same time wherever it stands.
    characters = F.split(F.concat(F.lit("^"), host, F.lit("$"), path), "")
    return F.transform(F.array(characters), grams)[0]


def _hashed(urls: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="__grams", outputCol="__features").transform(
        urls.withColumn("__grams", _grams(F.col("host"), F.col("path"))))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression to ``url`` and ``unwanted``; the table is small by its purpose."""
    host, path = host_and_path(F.col("url"))
    rows = _hashed(labelled.select(host.alias("host"), path.alias("path"), F.col("unwanted").cast("double")))
    learner = LogisticRegression(featuresCol="__features", labelCol="unwanted", regParam=0.0001, maxIter=60)
    # A fitted model holds its session, which can't be sent to tasks once it has observed a query.  A saved one doesn't.
    path = f"{checkpoint_root(labelled.sparkSession)}/llm-url-model-{uuid.uuid4().hex}"
    learner.fit(rows.coalesce(1).cache()).save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted`` (the model's probability).

    Every row stays.  A null URL, or one without ``://``, has an empty host and
    path, fits no rule, and is allowed: nothing speaks against it.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    scored = train(labelled).setProbabilityCol("__probability").transform(_hashed(split)).withColumn(
        "unwanted", F.when((F.col("host") == "") & (F.col("path") == ""), F.lit(0.0))
        .otherwise(vector_to_array("__probability")[1]))
    judged = F.when(F.col("unwanted") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, judged).alias("verdict"),
                         "unwanted")
