"""Remove boilerplate lines with a log-template tree, using only Spark SQL functions.

Lines are parsed as in a fixed-depth log parser. Tokens containing a digit are masked, and each line is routed to a
*leaf* by its token count and leading tokens. Within a leaf, each remaining *field* is scored by its support: how
many texts have the same value at the same position. A line's highest-support fields are constant, much rarer ones
are variable, and together they form its *template*. Lines whose template recurs across documents are dropped.

Fields are classified by frequency rather than arrival order, so the result does not depend on partitioning.
Template mining uses only hashes. The texts are shuffled once, to join them to their lists of dropped lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm.groups import salted_join_groups, summarize_groups
from keytrail.llm.rows import text_or_empty, unwrap, wrap
from keytrail.operators.columns import with_column_once
from keytrail.session import materialize

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and detecting recurring templates.

    Attributes:
        leading_tokens: number of leading tokens that, along with the token count, determine a line's leaf.
        similarity: minimum fraction of a line's remaining fields that must be constant.
        min_texts: minimum number of distinct texts for a template to count as recurring. Duplicate texts count once.
        fields: maximum fields per line. Each remaining token is a field; longer lines use several tokens per field.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_texts: int = 5
    fields: int = 16

    def tokens(self, line: Column) -> Column:
        """Tokenize a line, masking tokens that contain a digit unless that would leave no letters."""
        masked = F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
        normalized = F.when(
            line.rlike("[0-9]") & masked.rlike(r"\p{L}"), masked
        ).otherwise(line)
        return F.regexp_extract_all(normalized, F.lit(r"\S++"), 0)

    def field_width(self, tokens: Column) -> Column:
        """Return the number of tokens per field for a line."""
        return F.greatest(
            F.ceil((F.size(tokens) - self.leading_tokens) / self.fields).cast("int"),
            F.lit(1),
        )

    def render(self, tokens: Column, variable_fields: Column) -> Column:
        """Render a template as text, given the indices of its variable fields."""

        def render_token(token: Column, position: Column) -> Column:
            field = (
                F.floor((position - self.leading_tokens) / self.field_width(tokens)) + 1
            )
            return F.when(
                F.array_contains(variable_fields, field.cast("int")), WILDCARD
            ).otherwise(token)

        return F.array_join(F.transform(tokens, render_token), " ")


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines that match a recurring template from the ``text`` of ``docs``.

    Adds ``n_lines`` (before removal), ``n_dropped``, and the ``templates`` of the dropped lines in order. With
    ``keep_first``, each template is kept in the text with the smallest doc_id that has it, so no content is lost entirely.

    Lines are split on \\n, and blank lines are always kept. A null text stays null and has no lines. Rows with equal
    texts get the same result, whether their ids are distinct, duplicated or null; null ids sort last.
    """
    lines, dropped = F.col("lines"), F.col("dropped")
    tokens = F.transform(
        dropped["line_no"], lambda line_no: tree.tokens(lines[line_no])
    )
    return unwrap(
        _with_dropped_lines(docs, tree, keep_first),
        text=_cleaned_text(),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        n_dropped=F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
        templates=F.coalesce(
            F.zip_with(tokens, dropped["variable"], tree.render), F.array()
        ),
    )


def strip_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines like ``drop_template_lines``, but add no columns and drop rows that become blank."""
    df = with_column_once(
        _with_dropped_lines(docs, tree, keep_first), "text", _cleaned_text()
    )
    return unwrap(
        df.filter(F.isnull("dropped") | F.col("text").rlike(r"\S")), text=F.col("text")
    )


def _with_dropped_lines(
    docs: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return the wrapped rows with their ``lines``, and the line numbers and variable fields of any ``dropped`` lines."""
    df = wrap(docs).withColumn("text_key", F.xxhash64(text_or_empty("row.text")))
    df = df.withColumn(
        "doc_id", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(2**63 - 1))
    )
    lines = _assign_templates(_find_candidate_lines(df, tree), tree)

    recurring_templates = summarize_groups(
        lines,
        "template",
        F.count_distinct("text_key").alias("n_texts"),
        F.min(F.struct("doc_id", "text_key"))["text_key"].alias("first_text"),
        having=F.col("n_texts") >= tree.min_texts,
    )
    dropped_lines = (
        salted_join_groups(
            lines, recurring_templates, "template", ["doc_id", "text_key", "line_no"]
        )
        .filter("text_key != first_text" if keep_first else "true")
        .groupBy("doc_id", "text_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("line_no", "variable"))).alias(
                "dropped"
            )
        )
    )
    df = df.join(dropped_lines.hint("shuffle_hash"), ["doc_id", "text_key"], "left")
    return with_column_once(
        df, "lines", F.split(F.col("row.text").cast("string"), "\n")
    )


def _find_candidate_lines(df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the hashed lines of leaves in which a template could recur. Field 0 represents the leaf itself."""
    tokens = F.col("tokens")
    width = F.col("width")
    depth = tree.leading_tokens
    starts = F.when(
        F.size(tokens) > depth, F.sequence(F.lit(depth + 1), F.size(tokens), width)
    ).otherwise(F.array())
    parsed = materialize(
        df.select(
            "doc_id",
            "text_key",
            F.posexplode(F.split(text_or_empty("row.text"), "\n")).alias(
                "line_no", "line"
            ),
        )
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("tokens", tree.tokens(F.col("line")))
        .withColumn("width", tree.field_width(tokens))
        .select(
            "doc_id",
            "text_key",
            "line_no",
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, depth)).alias("leaf"),
            F.transform(
                starts, lambda start: F.hash(F.slice(tokens, start, width))
            ).alias("fields"),
        ),
        "lines",
    )
    n_texts = F.count_distinct("text_key").alias("n_texts")
    leaves = summarize_groups(
        parsed, "leaf", n_texts, having=F.col("n_texts") >= tree.min_texts
    )
    candidates = salted_join_groups(
        parsed, leaves.drop("n_texts"), "leaf", ["doc_id", "text_key", "line_no"]
    )
    candidates = candidates.withColumns(
        {"shape": F.xxhash64("leaf", "fields"), "fields": F.array_prepend("fields", 0)}
    )
    return materialize(candidates, "lines")


def _assign_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the lines that have enough frequent fields, with their ``template`` and its ``variable`` fields."""
    shapes = lines.groupBy("shape", "leaf", "fields").agg(
        F.count("*").alias("n_lines"), F.count_distinct("text_key").alias("n_texts")
    )
    values = materialize(shapes, "shapes").selectExpr(
        "shape",
        "leaf",
        "n_lines",
        "n_texts",
        "size(fields) - 1 AS n_fields",
        "posexplode(fields) AS (field, hash)",
    )
    values = values.withColumn("value", F.xxhash64("leaf", "field", "hash"))
    support = F.sum("n_texts").alias("support")
    frequent_values = summarize_groups(
        values, "value", support, having=F.col("support") >= tree.min_texts
    )

    # Field 0 always has the highest support, so this is the support of the last field needed to reach the similarity.
    support_cutoff = F.get(
        "ranked", F.ceil(F.col("n_fields") * tree.similarity).cast("int")
    )["support"]
    constant_fields = F.filter(
        "ranked", lambda field: 2 * field["support"] >= F.col("needed")
    )
    templates = (
        salted_join_groups(
            values.select("value", "shape", "n_lines", "n_fields", "field"),
            frequent_values,
            "value",
            ["shape"],
        )
        .groupBy("shape", "n_lines", "n_fields")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "field", "value")), asc=False
            ).alias("ranked")
        )
        .withColumn("needed", support_cutoff)
        .filter("needed IS NOT NULL")
        .select(
            "shape",
            F.col("n_lines").alias("n_rows"),
            F.xxhash64(F.sort_array(constant_fields["value"])).alias("template"),
            F.array_except(
                F.sequence(F.lit(0), "n_fields"), constant_fields["field"]
            ).alias("variable"),
        )
    )
    line_keys = lines.select("doc_id", "text_key", "line_no", "shape")
    return materialize(
        salted_join_groups(
            line_keys, materialize(templates, "templates"), "shape", line_keys.columns
        ),
        "lines",
    )


def _cleaned_text() -> Column:
    lines, dropped = F.col("lines"), F.col("dropped")
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped["line_no"]
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: lines[line_no]), "\n"
    )
    return F.when(dropped.isNull(), F.col("row.text")).otherwise(cleaned_text)
