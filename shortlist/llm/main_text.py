"""Extract the main content of a web page using a graphical model over its DOM tree.

Each element and text block is classified as content or boilerplate. Features score each node
individually, and parent-child potentials encourage adjacent nodes to share a label: a one-word
paragraph is kept with its article, and a long comment is dropped with its thread.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import batch_by_size, iter_strings
from shortlist.llm.columns import text_or_empty
from shortlist.llm.page_features import PRIOR_WEIGHTS, PageLayout
from shortlist.llm.page_tree import TEXT_TAG, parse_page
from shortlist.llm.sampling import bounded_sample
from shortlist.llm.tree_field import Forest, TreeField

SAMPLE_PAGES = 1_000
BLOCK_SEPARATOR = "\n\n"

_NUM_LEARNERS = 4
_NODES_PER_BATCH = 20_000
# The prior penalty for a label that differs from the parent's is 2 for elements, 3 for text blocks.
DEFAULT_MODEL = TreeField(
    np.array(PRIOR_WEIGHTS, float), np.multiply.outer([2.0, 3.0], np.eye(2) - 1)
)


@dataclass(frozen=True)
class MainTextModel:
    """A main text extractor and the number of labelled pages it was trained on."""

    field: TreeField
    trained_on: int

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        label_col: str | None = None,
        *,
        sample_pages: int = SAMPLE_PAGES,
        steps: int = 30,
        pull: float = 0.2,
        seed: int = 0,
        id_col: str = "page_id",
        html_col: str = "html",
    ) -> "MainTextModel":
        """Train on at most ``sample_pages`` pages, sampled by a seeded hash of the id.

        ``label_col`` holds the ground-truth main text, with blocks joined by two line feeds; pages
        with a null label are skipped. If it is omitted, labels are derived from ``article`` or
        ``main`` elements on pages that have them. Each page is augmented with a copy that hides
        this semantic markup, so the model learns not to depend on it.

        Only text nodes are labelled; element states are marginalized out. Several tasks train on
        separate shards, regularized towards the prior with strength ``pull``, and their parameters
        are averaged. If no page has a label, the prior model is returned.
        """
        label = F.col(label_col) if label_col else F.lit(None).cast("string")
        candidates = pages.select(
            F.xxhash64(id_col).alias("draw"),
            text_or_empty(html_col).alias("html"),
            label.alias("label"),
        )
        candidates = (
            candidates.filter(F.col("label").isNotNull()) if label_col else candidates
        )
        sample = bounded_sample(
            candidates, F.col("draw"), F.lit("page"), sample_pages, seed
        ).rows

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("draw", "ascending"), ("html", "ascending")])
            examples = list(
                _iter_training_examples(
                    iter_strings(shard["html"]), shard["label"].to_pylist()
                )
            )
            model = DEFAULT_MODEL
            if examples:
                layouts, labels = zip(*examples)
                model = model.trained(
                    _build_forest(layouts), np.concatenate(labels), steps, pull
                )
            return pa.table(
                {"pages": [len(examples) // 2], "parameters": [model.parameters]}
            )

        shards = sample.withColumn(
            "learner", F.pmod("draw", F.lit(_NUM_LEARNERS))
        ).groupBy("learner")
        shard_results = sorted(
            shards.applyInArrow(
                train_shard, "pages long, parameters array<double>"
            ).collect()
        )
        if not (num_pages := sum(result.pages for result in shard_results)):
            return cls(DEFAULT_MODEL, 0)
        mean_params = (
            sum(result.pages * np.array(result.parameters) for result in shard_results)
            / num_pages
        )
        return cls(DEFAULT_MODEL.with_parameters(mean_params), num_pages)

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add a ``text`` column containing the blocks whose content probability exceeds 0.5.

        Blocks are joined in page order by two line feeds. Pages are never truncated, and no
        shuffle is required. Null or empty pages, and pages without content, produce an empty
        string. All rows are preserved, and an existing ``text`` column is overwritten.
        """
        model = self.field

        @F.arrow_udf("string")
        def extract(html: pa.Array) -> pa.Array:
            return pa.array(_extract_main_texts(model, iter_strings(html)), pa.string())

        return pages.withColumn("text", extract(text_or_empty(html_col)))


def _extract_main_texts(model: TreeField, pages: Iterable[str]) -> Iterator[str]:
    layouts = (PageLayout(parse_page(html)) for html in pages)
    for batch in batch_by_size(
        layouts, lambda layout: len(layout.nodes), _NODES_PER_BATCH
    ):
        content_flags = iter(model.marginals(_build_forest(batch))[0] > 0.5)
        for layout in batch:
            predictions = zip(layout.nodes, islice(content_flags, len(layout.nodes)))
            yield BLOCK_SEPARATOR.join(
                node.text
                for node, is_content in predictions
                if is_content and node.text
            )


def _iter_training_examples(
    pages: Iterable[str], main_texts: Iterable[str | None]
) -> Iterator[tuple[PageLayout, np.ndarray]]:
    """Yield each labelled page's layout and node labels, with and without semantic markup."""
    for html, main_text in zip(pages, main_texts):
        page = parse_page(html)
        layout = PageLayout(page)
        blocks = (
            layout.marked_blocks()
            if main_text is None
            else main_text.split(BLOCK_SEPARATOR)
        )
        if blocks is not None:
            label_by_text = dict.fromkeys(blocks, 1) | {"": 0}
            labels = np.array([label_by_text.get(node.text, -1) for node in page.nodes])
            yield layout, labels
            yield PageLayout(page, bare=True), labels


def _build_forest(layouts: Iterable[PageLayout]) -> Forest:
    topology, features = [], []
    for layout in layouts:
        offset = len(topology)
        topology += [
            (offset + node.parent, node.depth, node.tag == TEXT_TAG)
            for node in layout.nodes
        ]
        features += layout.evidence()
    return Forest(*np.array(topology).T, np.array(features, float))
