-- distinct_merchants: reference formulation in DuckDB SQL over the card tables.
SELECT DISTINCT merchant FROM card_txns WHERE merchant IS NOT NULL
