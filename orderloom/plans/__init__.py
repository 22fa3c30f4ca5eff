"""Refresh jobs that persist their output: extract, stage, warehouse build, publishing and the end-to-end pipeline."""
