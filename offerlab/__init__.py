"""offerlab: contextual-bandit offer decisions as Spark DataFrame jobs.

Every operator takes DataFrames and returns DataFrames; nothing on the hot path
leaves the JVM except the few steps that need NumPy (matrix solves, the neural
policy and the count-window stream state).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
