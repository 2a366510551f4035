"""Deterministic model fitting on Spark. Results do not depend on input partitioning."""
