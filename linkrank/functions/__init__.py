"""Column expressions shared by the operators."""

from linkrank.functions.text import (
    escape_java,
    http_page,
    java_trim,
    rank_text,
)

__all__ = ["escape_java", "http_page", "java_trim", "rank_text"]
