"""DataFrame → DataFrame operators: cleaning, the star schema, sales,
logistics and territory measures, customer lifecycle measures, dashboard
visual queries, slicers and report analyses."""
