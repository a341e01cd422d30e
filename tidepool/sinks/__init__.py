"""Writers: text folders, JDBC tables, search-index bulk requests, labelled lines."""
