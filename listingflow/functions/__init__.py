"""Column-to-Column functions: number parsing, category splitting."""

from listingflow.functions.parsing import (
    is_blank,
    parse_count,
    parse_percent,
    parse_price,
    parse_rating,
    split_category,
)

__all__ = [
    "is_blank", "parse_count", "parse_percent", "parse_price", "parse_rating", "split_category",
]
