"""DataFrame operators: counting and ranking, joins, dense ids, sampling and sessions."""
