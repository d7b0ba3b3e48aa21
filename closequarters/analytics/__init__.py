"""DataFrame transformations for analyzing typed reports, cleaned points and candidates."""
