-- The pitch types that the device knows.
SELECT unnest(['Changeup', 'Curveball', 'Cutter', 'Four-Seam', 'Sinker', 'Slider', 'Splitter'])
