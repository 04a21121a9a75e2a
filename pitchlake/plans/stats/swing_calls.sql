-- The calls that mean the batter swung.
SELECT unnest(['FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable', 'InPlay', 'StrikeSwinging'])
