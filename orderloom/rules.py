"""Configurable business rules for a pipeline run."""

from dataclasses import dataclass

from orderloom.cleaning.faults import SALE_STATUSES


@dataclass(frozen=True)
class BusinessRules:
    """Settings for sale statuses, order id formatting and metric scope.

    A valid line counts as a sale if its cleaned status is one of ``sale_statuses``. An order id made of ``id_prefix``
    and digits is padded to ``id_width`` digits. Category revenue is filtered to ``category_group``, and product
    rankings are limited to ``top_k``.
    """

    sale_statuses: tuple[str, ...] = SALE_STATUSES
    id_prefix: str = "A-"
    id_width: int = 3
    category_group: str = "Sweet"
    top_k: int = 3

    def __post_init__(self):
        if self.id_width < 1 or self.top_k < 1:
            raise ValueError("id_width and top_k must be at least 1")


DEFAULT_RULES = BusinessRules()
