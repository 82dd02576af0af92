"""Tests of the library. TEST_DATA_DIR names the folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
