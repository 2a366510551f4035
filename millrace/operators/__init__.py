"""Domain-agnostic DataFrame transformations, parameterised by column name.

Most are lazy and only build a query plan. Those that compute input statistics or materialise an
intermediate table, such as running values, quantiles and graphs, trigger Spark jobs when called.
"""
