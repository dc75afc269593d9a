"""stockroom: supply-chain analytics on Spark.

Loads a consumer-goods supply-chain workbook (product master, wide monthly sales
and rolling forecast, purchase-order lines, stock on hand, suppliers), cleans it,
restricts it to active SKUs, and computes inventory health, forecast accuracy,
sales against plan and scorecard metrics as lazy Spark DataFrames.
"""

from stockroom.model import POLICY, Model, Policy, build_model, load_model
from stockroom.session import build_session, shared_dir

__all__ = ["POLICY", "Model", "Policy", "build_model", "build_session", "load_model", "shared_dir"]
