"""Make downloaded sites browsable offline by rewriting their links to the stored copies nearest in time.

Links are extracted during the payload scan and resolved without the file contents. The contents are then joined once,
with each copy's final list of replacements. A run publishes:

* `copies/`: the `content` of every copy, modified or not, keyed by `address`
* `unresolved/`: each `link` with no matching copy, with its source page and capture time
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import html
from pagekeep.functions.urls import url_to_page_key, resolve_link
from pagekeep.operators.balancing import Payloads, join_contents, prefilter_payloads
from pagekeep.operators.captures import with_columns_evaluated_once
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import COPY_KEY, get_stored_copies
from pagekeep.operators.timeline import join_nearest
from pagekeep.scratch import materialize, materialize_with_metrics, scratch_scope, store
from pagekeep.sources.outputs import VersionedOutput


@scratch_scope()
def publish_browsable(
    manifest: DataFrame,
    payloads: Payloads,
    output: VersionedOutput,
    root: str = "/replay/",
) -> DataFrame:
    """Publish and return the copies from `get_stored_copies`, each at the address `{root}{capture_time}/{page}`.

    In markup, link and image URLs are rewritten to the target's copy nearest in time, if any. Ties go to the earlier
    copy. URL fragments and all other bytes are preserved. Each copy's links are counted as `rewritten` or `unresolved`.
    """

    def build_replay_url(time_col: str, page_col: str) -> Column:
        return F.concat(F.lit(root), time_col, F.lit("/"), page_col)

    copies, metrics = materialize_with_metrics(
        get_stored_copies(manifest, payloads), "copies", n=F.count("*")
    )
    links = materialize(
        _extract_links(copies, prefilter_payloads(payloads, copies, metrics["n"])),
        "links",
    )
    targets = copies.selectExpr(
        "page AS target", "epoch", "capture_time AS target_time"
    )
    links = materialize(
        join_nearest(links, targets, "target", "target_time"), "resolved-links"
    )
    fragment = F.regexp_extract("link", "(?s)#.*", 0)
    replacement = F.coalesce(
        F.concat(
            html.decode_latin1(build_replay_url("target_time", "target")), fragment
        ),
        "link",
    )
    edits = links.groupBy(COPY_KEY).agg(
        F.sort_array(F.collect_list(F.struct("link_no", replacement.alias("text"))))[
            "text"
        ].alias("links"),
        F.count("target_time").alias("rewritten"),
        F.count_if(F.isnull("target_time")).alias("unresolved"),
    )
    rewrite_plan = materialize(copies.join(edits, COPY_KEY, "left").fillna(0), "edits")
    content = F.when(F.isnull("links"), F.col("content")).otherwise(
        html.replace_links(F.col("content"), F.col("links"))
    )
    rewritten = join_contents(rewrite_plan, "file_path", payloads).select(
        build_replay_url("capture_time", "page").alias("address"),
        *COPY_KEY,
        "rewritten",
        "unresolved",
        content.alias("content"),
    )
    with output.publish(replace=True) as part:
        unresolved = links.filter("target_time IS NULL").select(
            *COPY_KEY, html.decode_link(F.col("link")).alias("link")
        )
        store(unresolved, f"{part}/unresolved")
        return store(rewritten, f"{part}/copies")


def _extract_links(copies: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per link per copy, with its `target` page key, or an empty string if it has none."""
    file_links = files.filter(html.is_markup(F.col("content"))).select(
        "file_path", html.extract_links(F.col("content")).alias("all")
    )
    exploded_links = F.posexplode("all").alias("link_no", "link")
    links = skew_join(copies, file_links, "file_path").select(
        *COPY_KEY, "epoch", exploded_links
    )
    links = with_columns_evaluated_once(links, text=html.decode_link(F.col("link")))
    target = url_to_page_key(resolve_link(F.col("text"), F.col("page")))
    return links.withColumn("target", F.coalesce(target, F.lit(""))).drop("text")
