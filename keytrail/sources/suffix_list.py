"""Read the Public Suffix List from its published text format."""

from pyspark.sql import DataFrame, SparkSession

from keytrail import schema
from keytrail.paths import Location

# Classpath resource for the copy of the list bundled with Spark's HTTP client library.
_BUNDLED_LIST = "mozilla/public-suffix-list.txt"
_PRIVATE_SECTION = "===BEGIN PRIVATE DOMAINS==="


def read_suffix_list(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read suffix rules from ``path`` or Spark's bundled copy. Non-ASCII rules appear in both Unicode and Punycode."""
    text = Location(spark, path).read_text() if path else _bundled_text(spark)
    public_section, _, private_section = text.partition(_PRIVATE_SECTION)
    rules = {
        rule: is_private
        for section, is_private in ((private_section, True), (public_section, False))
        for tokens in map(str.split, section.splitlines())
        if tokens and not tokens[0].startswith("//")
        for rule in (tokens[0], _punycode(tokens[0]))
    }
    return spark.createDataFrame(list(rules.items()), schema.SUFFIX_RULES)


def _punycode(rule: str) -> str:
    labels = rule.removeprefix("!").split(".")
    encoded = (
        label if label.isascii() else "xn--" + label.encode("punycode").decode()
        for label in labels
    )
    return ("!" if rule.startswith("!") else "") + ".".join(encoded)


def _bundled_text(spark: SparkSession) -> str:
    jvm = spark.sparkContext._jvm
    resource = jvm.ClassLoader.getSystemResource(_BUNDLED_LIST)
    if resource is None:
        raise FileNotFoundError(
            "This Spark has no copy of the public suffix list. Give the path of one."
        )
    return jvm.org.apache.commons.io.IOUtils.toString(resource, "UTF-8")
