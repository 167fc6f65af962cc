"""Jobs: each combines sources and operators into one query over the input tables."""
