"""Writers: silver tables, published tables, per-area outputs and relational databases."""
