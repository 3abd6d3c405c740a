"""The jobs: warehouse build, reports, edits and dashboard analytics."""
