"""Run all audit rules and report a pass/fail result for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, isnull, sort_array

from tillhouse.audit import amounts, integrity, lifecycle, timing
from tillhouse.audit.rule_set import RuleSet
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import literal_table, full_outer_join_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.extract import Extract
from tillhouse.sources.lazy_tables import LazyTables
from tillhouse.sources.storage import write_tables, table_path

RULE_SETS = (
    *integrity.RULE_SETS,
    *amounts.RULE_SETS,
    *lifecycle.RULE_SETS,
    *timing.RULE_SETS,
)
MAX_EXAMPLES = 5


def build_audit_report(
    extract: Extract, findings_dir: str, rule_sets: Sequence[RuleSet] = RULE_SETS
) -> DataFrame:
    """Return one row per rule with its section, pass/fail result, violation count and lowest offending IDs.

    All violations are written to ``findings_dir`` for remediation, one table per rule set.
    """
    spark = extract.spark
    jobs = {
        rule_set.find_violations.__name__: rule_set.find_violations
        for rule_set in rule_sets
    }
    write_tables(
        spark, LazyTables(jobs, lambda name: jobs[name](extract)), findings_dir
    )
    paths = [table_path(findings_dir, name) for name in jobs]
    findings = spark.read.schema("rule string, offender_id bigint").parquet(*paths)

    rule_rows = [
        (rule, rule_set.section) for rule_set in rule_sets for rule in rule_set.rules
    ]
    examples = (
        top_n_per_group(findings, ["rule"], ["offender_id"], MAX_EXAMPLES)
        .groupBy("rule")
        .agg(
            array_join(sort_array(collect_list("offender_id")), ", ").alias("examples")
        )
    )
    rules = literal_table(spark, rule_rows, "rule string, section string")
    return full_outer_join_all(
        [rules, findings.groupBy("rule").count(), examples], ["rule"]
    ).select(
        "rule",
        "section",
        *alias_columns(passed=isnull("count"), violations=zero_if_null("count")),
        "examples",
    )
