"""Column expressions shared by the operators; all stay inside Spark's code generation."""

from panelcast.functions.columns import (adjusted_skew, capitalize, clamp, gain, loss,
                                         norm_symbol, pearson, safe_div, trailing,
                                         trim_ws, pct_change)

__all__ = ["adjusted_skew", "capitalize", "clamp", "gain", "loss", "norm_symbol", "pearson",
           "safe_div", "trailing", "trim_ws", "pct_change"]
