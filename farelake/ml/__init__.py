"""Fare models: buy-or-wait advice, price drops, expected prices, route segments and seller effects."""
