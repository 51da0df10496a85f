"""The jobs and reports, written as DataFrame -> DataFrame functions."""
