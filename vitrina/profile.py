"""Shop profile: every constant that ties the engine to one shop's markup and wording.

A profile is a frozen dataclass so it can be passed into Spark jobs and compared.
Replace fields with ``dataclasses.replace`` to point the engine at another shop.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Product-name prefixes that define the catalogue category, in the shop's order:
# RAM, processor, SSD, motherboard, graphics card.  Matching is case-sensitive and
# needs no word boundary, so "Процессорный кулер" is classed as "Процессор".
CATEGORY_LABELS = (
    "Оперативная память",
    "Процессор",
    "SSD",
    "Материнская плата",
    "Видеокарта",
)

# Attribute patterns (Java regex syntax, as evaluated by Spark):
# capacity: a number with an optional point part, at most one blank, then GB or TB in Cyrillic;
# socket: the word "сокет", an optional Intel/AMD vendor word, then the socket token;
# memory type: DDR generations with optional G prefix and X suffix, or HBM variants.
CAPACITY_PATTERN = r"((?:\d+\.)?\d+)\s?(ГБ|ТБ)"
SOCKET_PATTERN = r"сокет(?:\s(?:Intel|AMD))?\s([\d\w]+)"
MEMORY_TYPE_PATTERN = r"G?DDR\dX?|HBM\d?\w?"

# Currency word removed from price texts.  The dot is a regex wildcard on purpose:
# "руб." and "руб," both go, while a bare trailing "руб" stays and fails to parse.
CURRENCY_PATTERN = r"руб."


def _escape(text: str) -> str:
    """Escape regex metacharacters only, leaving letters and blanks as they are."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


@dataclass(frozen=True)
class ShopProfile:
    """Constants of one shop: URLs, source host, card selectors, labels and patterns."""

    base_url: str = "https://shop.example/index.php?route=product/category&path="
    source: str = "shop.example"
    # CSS class tokens of the card markup.
    card_class: str = "product-layout"
    title_class: str = "us-module-title"
    description_class: str = "us-product-list-description"
    price_old_class: str = "us-module-price-old"
    price_new_class: str = "us-module-price-new"
    price_actual_class: str = "us-module-price-actual"
    # The cart button is matched on its whole class attribute, not on one token.
    button_classes: str = "us-module-cart-btn button-cart"
    # Button text (lower-cased, stripped) that means "in stock".
    cart_label: str = "в корзину"
    category_labels: tuple[str, ...] = CATEGORY_LABELS
    capacity_pattern: str = CAPACITY_PATTERN
    socket_pattern: str = SOCKET_PATTERN
    memory_type_pattern: str = MEMORY_TYPE_PATTERN
    currency_pattern: str = CURRENCY_PATTERN

    @property
    def category_pattern(self) -> str:
        """Anchored alternation of the category labels."""
        return "^(" + "|".join(_escape(label) for label in self.category_labels) + ")"

    def selectors(self) -> dict[str, str]:
        """The card selectors handed to the HTML extraction step."""
        return {
            "card": self.card_class,
            "title": self.title_class,
            "button": self.button_classes,
            "description": self.description_class,
            "price_old": self.price_old_class,
            "price_new": self.price_new_class,
            "price_actual": self.price_actual_class,
        }


DEFAULT_PROFILE = ShopProfile()
