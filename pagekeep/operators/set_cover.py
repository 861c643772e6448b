"""Compute an irredundant set cover: every item is covered, and no selected set can be removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize_with_metrics


def find_irredundant_cover(items: DataFrame) -> DataFrame:
    """Return the selected sets as `choice`. An item's `choices` is a short array of the sets containing it, best first.

    A set becomes permanently *required* once it is an item's only candidate. Each iteration removes the items covered
    by a required set, retains the best candidate of every other item, and prunes all remaining sets at once. No item
    therefore loses its last candidate, and each set in the result covers an item that no other selected set covers.
    """
    undecided_count = F.expr("count_if(size(choices) > 1)")
    while True:
        items, metrics = materialize_with_metrics(
            items.select("choices").distinct(), "cover", undecided=undecided_count
        )
        required_sets = items.filter("size(choices) = 1").selectExpr(
            "choices[0] AS choice"
        )
        if not metrics["undecided"]:
            return required_sets
        candidates = items.filter("size(choices) > 1").selectExpr(
            "choices", "explode(choices) AS choice"
        )
        uncovered_items = (
            skew_join(
                candidates,
                required_sets.selectExpr("choice", "true AS covered"),
                "choice",
                "left",
            )
            .groupBy("choices")
            .agg(F.count("covered").alias("covered"))
            .filter("covered = 0")
        )
        retained_sets = uncovered_items.selectExpr("choices[0] AS choice").distinct()
        pruned_choices = (
            skew_join(
                uncovered_items.selectExpr("choices", "explode(choices) AS choice"),
                retained_sets,
                "choice",
                "left_semi",
            )
            .groupBy("choices")
            .agg(F.expr("array_intersect(choices, collect_list(choice)) AS remaining"))
            .selectExpr("remaining AS choices")
        )
        items = pruned_choices.unionByName(
            required_sets.selectExpr("array(choice) AS choices")
        )
