"""Column expressions shared by the jobs."""

from tillbook.functions.text import (customer_key, first_word, like_pattern_regex, matches_pattern,
                                     money_text, price_text, product_label, title_case)
from tillbook.functions.joins import attach_small

__all__ = ["customer_key", "first_word", "like_pattern_regex", "matches_pattern", "money_text",
           "price_text", "product_label", "title_case", "attach_small"]
