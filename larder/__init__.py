"""Larder: food-composition data on Spark, from raw CSV dumps to ranked search and reports."""
