-- distinct_counts: reference formulation in DuckDB SQL over the card tables.
SELECT count(DISTINCT cc_no)::BIGINT AS cards, count(DISTINCT merchant)::BIGINT AS merchants FROM card_txns
