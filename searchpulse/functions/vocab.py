"""Retail vocabularies. Matching is by case-insensitive substring, so
"border" matches "order" and "Transport" matches "sport"."""

# The trending analyser's 19 retail terms, matched in a query or its breakdown.
ANALYSER_RETAIL_TERMS = (
    "buy", "shop", "sale", "price", "store", "amazon", "walmart", "deal", "discount",
    "product", "shopping", "purchase", "order", "nike", "adidas", "apple", "samsung",
    "iphone", "playstation",
)

# The flat-export retail terms: the analyser's 19 plus five more, matched in the query.
EXPORT_RETAIL_TERMS = ANALYSER_RETAIL_TERMS + ("xbox", "best buy", "target", "ebay", "etsy")

# The 24 words that mark a taxonomy path as retail-relevant.
TAXONOMY_RETAIL_WORDS = (
    "shopping", "retail", "fashion", "apparel", "beauty", "food", "grocery", "home",
    "garden", "electronics", "computer", "consumer", "sport", "toy", "game", "travel",
    "automotive", "finance", "health", "fitness", "lifestyle", "luxury", "discount", "deal",
)
