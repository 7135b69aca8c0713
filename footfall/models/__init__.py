"""Models trained on shopper events. Spark processes the data; only coefficients are collected to the driver."""
