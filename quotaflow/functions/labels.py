"""Display labels of product lines."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.cells import _col

# Product-line display labels, keyed by the lower-case spelling.
PRODUCT_LINE_LABELS = {
    "logiquip": "Logiquip",
    "cygnus": "Cygnus",
    "summit medical": "Summit Medical",
    "inspektor": "InspeKtor",
    "sunoptic": "Sunoptic",
    "ternio": "Ternio",
    "novo": "Novo",
    "chemence": "Chemence",
    "miscellaneous": "Miscellaneous",
    "streamlite": "Streamlite",
    "surgical instruments": "Surgical Instruments",
    "services": "Services",
    "mastel surgical": "Mastel Surgical",
    "pure processing": "Pure Processing",
}


def canonical_product_line(c) -> Column:
    """The display label of a product line, matched without regard to case; others pass."""
    c = _col(c)
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(PRODUCT_LINE_LABELS.items())])
    return F.coalesce(F.try_element_at(mapping, F.lower(c)), c)


def title_case(c) -> Column:
    """Each word's first letter upper case, the rest lower case."""
    return F.initcap(_col(c))
