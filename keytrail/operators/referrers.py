"""Parse the URLs in a log into hosts, domains, query parameters and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import urls
from keytrail.functions.aggregates import count_as
from keytrail.operators.columns import with_column_once
from keytrail.schema import ENGINE, KEYWORD
from keytrail.sources.tables import Tables


def explode_params(df: DataFrame, url_col: str) -> DataFrame:
    """Return one row per query parameter name in ``url_col``, with its last non-blank value."""
    indexed_params = F.transform(
        urls.params(urls.query(url_col)),
        lambda param, index: F.struct(
            param["param_name"].alias("name"), index, param.alias("param")
        ),
    )
    sorted_params = F.col("_by_name")
    deduped = F.filter(
        sorted_params,
        lambda entry, index: ~entry["name"].eqNullSafe(
            F.get(sorted_params, index + 1)["name"]
        ),
    )
    return with_column_once(df, "_by_name", F.sort_array(indexed_params)).select(
        *df.columns, F.inline(deduped["param"])
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the authority, host and query of each distinct referrer and page URL."""
    all_urls = Tables(spark, data_dir).hits.select(
        F.explode(F.array("referrer", "page_url")).alias("url")
    )
    return (
        all_urls.dropna()
        .distinct()
        .withColumns(
            {
                "authority": urls.authority("url"),
                "host": urls.host("url"),
                "query": urls.query("url"),
            }
        )
    )


def registered_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referring host with its registered domain and hit count."""
    tables = Tables(spark, data_dir)
    referred_hits = tables.hits.filter(F.isnotnull("referrer"))
    hosts = referred_hits.groupBy(urls.host("referrer").alias("host")).agg(
        count_as("hits")
    )
    resolved = tables.suffixes.with_domain(hosts, F.col("host"), "registered_domain")
    return resolved.select("host", "registered_domain", "hits")


def query_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded query parameters of each distinct referrer."""
    referrers = (
        Tables(spark, data_dir)
        .hits.select("referrer")
        .filter(F.col("referrer").contains("?"))
    )
    return explode_params(referrers.distinct(), "referrer")


def parse_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the engine, keyword parameter and normalized keyword of each distinct search referrer."""
    tables = Tables(spark, data_dir)
    parser = tables.parser
    referrers = (
        tables.hits.select("referrer").filter(parser.matches("referrer")).distinct()
    )
    parsed = parser.with_keyword(referrers).withColumn(
        "keyword_param", parser.keyword_param()
    )
    return parsed.select("referrer", ENGINE, "keyword_param", KEYWORD)


def engine_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referring search engine with its keyword parameter and search count."""
    tables = Tables(spark, data_dir)
    parser = tables.parser
    searches = parser.with_engine(tables.hits.filter(parser.matches("referrer")))
    return (
        searches.groupBy(ENGINE)
        .agg(count_as("searches"))
        .select(
            ENGINE,
            parser.lists(ENGINE).alias("listed"),
            parser.keyword_param().alias("keyword_param"),
            "searches",
        )
    )
